"""Input tables with declared schemas, workbook scans and table sinks."""
