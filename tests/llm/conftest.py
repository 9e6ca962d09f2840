import pytest
from pyspark.sql import types as T

# Documents with a column that clashes with results of the operators.
DOCUMENT = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                         T.StructField("source", T.StringType()), T.StructField("score", T.StringType())])


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of documents from (doc_id, text, source) rows."""
    return lambda rows: spark.createDataFrame([(*r, "own") for r in rows], DOCUMENT)
