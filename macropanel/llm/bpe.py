"""Byte-level BPE by prefix dynamic programming.

For each prefix of a piece of text exactly one token can be the last one of its encoding: the
one that fits after the last token of the prefix before it. Storing that token per prefix gives
the whole encoding by walking back, makes appending exact (no earlier prefix changes), and
limits the work after an edit to the prefixes near it.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern published with the rank files: pieces are encoded one by one.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space after a space: there the pattern may cut inside the run.
_SPACE_RUN = regex.compile(r" \s")

#: Encoded units and token pairs that a process remembers; more are worked out again. A worker holds them
#: from task to task, also while it runs other operators.
REMEMBERED = 200_000


class PrefixEncoder:
    """Encodes pieces of bytes by the ranks of their tokens; a lower rank merges first."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self._fits: dict[int, bool] = {}

    def merged(self, data: bytes, below: int = 1 << 60) -> list[bytes]:
        """``data`` as the plain rule splits it: join the neighbours of lowest rank until none join.

        Only joins of a rank under ``below`` count.
        """
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(x + y, 1 << 60), i) for i, (x, y) in enumerate(zip(parts, parts[1:])))
            if rank >= below:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when they stand side by side."""
        if len(self._fits) >= REMEMBERED:
            self._fits.clear()
        x, y = self.tokens[left], self.tokens[right]
        apart = self._fits[left << 32 | right] = self.merged(x + y) == [x, y]
        return apart

    def extend(self, data: bytes, last: list[int], settled: list[int] | None = None) -> list[int]:
        """Complete ``last``, the last token of each prefix of ``data`` (last[0] is unused).

        ``settled`` holds the same from the end of ``data`` backwards, as known before an edit:
        once as many prefixes in a row agree with it as the longest token has bytes, the rest does too.
        """
        rank_of, known, fits, longest, agree = self.ranks.get, self._fits.get, self.fits, self.longest, 0
        for end in range(len(last), len(data) + 1):
            for start in range(end - 1, max(-1, end - longest - 1), -1):
                token = rank_of(data[start:end])
                if token is not None:
                    before = last[start]
                    apart = known(before << 32 | token) if start else True
                    if apart or apart is None and fits(before, token):
                        last.append(token)
                        break
            if settled is not None:
                back = len(data) - end
                agree = agree + 1 if back < len(settled) and settled[back] == last[end] else 0
                if agree >= self.longest:
                    return last + settled[:back][::-1]
        return last

    def walk(self, last: list[int]) -> list[int]:
        """The encoding that ends with the last token of the longest prefix."""
        ids, end = [], len(last) - 1
        while end:
            ids.append(last[end])
            end -= len(self.tokens[last[end]])
        return ids[::-1]

    def encode(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        return [whole] if whole is not None else self.walk(self.extend(piece, [-1]))


class EditablePiece:
    """A piece whose encoding follows appends and edits without starting over."""

    def __init__(self, encoder: PrefixEncoder, data: bytes = b""):
        self.encoder, self.data = encoder, data
        self.last = encoder.extend(data, [-1])

    def append(self, more: bytes) -> None:
        self.data += more
        self.last = self.encoder.extend(self.data, self.last)

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Put ``new`` in place of data[start:end]."""
        settled = self.last[end + self.encoder.longest:][::-1]
        self.data = self.data[:start] + new + self.data[end:]
        self.last = self.encoder.extend(self.data, self.last[:start + 1], settled)

    def ids(self) -> list[int]:
        return self.encoder.walk(self.last)


_MIX, _NO_KEY = np.uint64(0x9E3779B97F4A7C15), np.uint64((1 << 64) - 1)


class _Table:
    """Arrays of 64-bit keys looked up in one go: their values, or -1."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.layers: list[tuple[np.uint64, np.ndarray, np.ndarray]] = []
        while len(keys):  # keys that lose their slot to another go to the next, smaller layer
            shift = np.uint64(62 - len(keys).bit_length())
            slot = (keys * _MIX) >> shift
            held = np.full(1 << 64 - int(shift), _NO_KEY)
            value = np.full(len(held), -1, dtype=np.int64)
            held[slot], value[slot] = keys, values
            self.layers.append((shift, held, value))
            lost = held[slot] != keys
            keys, values = keys[lost], values[lost]

    def find(self, keys: np.ndarray) -> np.ndarray:
        mixed, found = keys * _MIX, np.full(len(keys), -1, dtype=np.int64)
        for shift, held, value in self.layers:
            slot = mixed >> shift
            hit = np.flatnonzero(held[slot] == keys)
            found[hit] = value[slot[hit]]
        return found


class BatchEncoder(PrefixEncoder):
    """Runs the prefix programme over many short pieces side by side."""

    #: Longer pieces are encoded one by one.
    WIDTH = 48
    _BASE = np.uint64(0x100000001B3)

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__(ranks)
        top = max(self.tokens) + 1
        self.size = np.zeros(top, dtype=np.int64)
        # How a token of several bytes was joined last, and when; single bytes are never joined.
        self.head, self.tail = np.zeros(top, dtype=np.int64), np.zeros(top, dtype=np.int64)
        self.joined_at = np.full(top, -1, dtype=np.int64)
        pairs: dict[int, int] = {}
        for token, rank in ranks.items():
            self.size[rank] = len(token)
            for cut in range(1, len(token)):
                x, y = ranks.get(token[:cut]), ranks.get(token[cut:])
                if x is not None and y is not None:
                    pairs[x << 32 | y] = rank
        for pair, rank in pairs.items():
            x, y = pair >> 32, pair & 0xFFFFFFFF
            if x < rank and y < rank and (self.joined_at[rank] < 0 or self._last_join(rank) == (x, y)):
                self.head[rank], self.tail[rank], self.joined_at[rank] = x, y, rank
        self.joins = _Table(np.array(list(pairs), dtype=np.uint64), np.array(list(pairs.values())))
        short = [token for token in ranks if len(token) <= self.WIDTH]
        self.token_of = _Table(np.array([self._digest(token) for token in short], dtype=np.uint64),
                               np.array([ranks[token] for token in short]))
        self.powers = np.cumprod(np.r_[np.uint64(1), np.full(self.WIDTH, self._BASE)], dtype=np.uint64)

    def _last_join(self, rank: int) -> tuple[int, int]:
        """The two tokens that the plain rule has left just before it makes this one."""
        parts = PrefixEncoder.merged(self, self.tokens[rank], below=rank)
        return self.ranks[parts[0]], self.ranks[parts[-1]]

    def _digest(self, token: bytes) -> int:
        value = 0
        for byte in token:
            value = (value * int(self._BASE) + byte + 1) & (1 << 64) - 1
        return value

    def apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``fits`` for arrays of tokens.

        Undoes joins from the latest on. Two tokens that touched at some time would have been
        joined across the border if their own join came before the one undone last.
        """
        result = np.ones(len(left), dtype=bool)
        at, limit = np.arange(len(left)), np.full(len(left), 1 << 60)
        while len(at):
            rank = self.joins.find((left << 32 | right).astype(np.uint64))
            across = (rank >= 0) & (rank < limit)
            result[at[across]] = False
            time_left, time_right = self.joined_at[left], self.joined_at[right]
            undo_left = time_left > time_right
            limit = np.where(undo_left, time_left, time_right + 1)
            left, right = np.where(undo_left, self.tail[left], left), np.where(undo_left, right, self.head[right])
            more = ~across & (np.maximum(time_left, time_right) >= 0)
            at, limit, left, right = at[more], limit[more], left[more], right[more]
        return result

    def encode_many(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece, packed as little-endian 32-bit integers; pieces of 1 to WIDTH bytes."""
        size = np.array([len(p) for p in pieces])
        width = int(size.max())
        text = np.frombuffer(b"".join([p.ljust(width, b"\0") for p in pieces]), dtype=np.uint8)
        text = text.reshape(-1, width).T.astype(np.uint64)
        digest = np.zeros((width + 1, len(pieces)), dtype=np.uint64)
        for k in range(width):
            digest[k + 1] = digest[k] * self._BASE + text[k] + np.uint64(1)
        last = np.zeros((width + 1, len(pieces)), dtype=np.int64)
        for end in range(1, width + 1):
            open_ = np.flatnonzero(size >= end)
            for start in range(end - 1, -1, -1):
                token = self.token_of.find(digest[end][open_] - digest[start][open_] * self.powers[end - start])
                good = token >= 0
                if start:
                    known = np.flatnonzero(good)
                    good[known] = self.apart(last[start][open_[known]], token[known])
                last[end][open_[good]] = token[good]
                open_ = open_[~good]
                if not len(open_):
                    break
        steps, end, each = [], size.copy(), np.arange(len(pieces))
        while end.any():
            steps.append(np.where(end > 0, last[end, each], -1))
            end -= np.where(end > 0, self.size[steps[-1]], 0)
        ids = np.array(steps[::-1]).T
        ends = np.cumsum((ids >= 0).sum(axis=1)) * 4
        packed = ids[ids >= 0].astype("<u4").tobytes()
        return [packed[x:y] for x, y in zip([0, *ends.tolist()], ends.tolist())]


class TextEncoder:
    """Encodes texts; remembers the ids of the units that they are made of."""

    def __init__(self, encoder: BatchEncoder):
        self.encoder = encoder
        self.packed: dict[str, bytes] = {}
        self.pieces = regex.compile(PIECES).findall

    def units(self, text: str) -> list[str]:
        """The text cut where the split pattern always cuts: before a space that a word follows."""
        if "\0" in text or _SPACE_RUN.search(text):
            return self.pieces(text)
        return text.replace(" ", "\0 ").split("\0")

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = [self.units(text) for text in texts]
        units = set().union(*cut)
        if len(self.packed) > REMEMBERED:  # common units are likely to be among these
            self.packed = {u: self.packed[u] for u in units & self.packed.keys()}
        unknown = list(units.difference(self.packed))
        parts = [[u.encode()] if u[1:].isalpha() and u[0] == " " else [p.encode() for p in self.pieces(u)]
                 for u in unknown]
        pieces = list({p for part in parts for p in part})
        short = [p for p in pieces if len(p) <= self.encoder.WIDTH]
        ids = dict(zip(short, self.encoder.encode_many(short))) if short else {}
        for piece in pieces:
            if piece not in ids:
                ids[piece] = np.array(self.encoder.encode(piece), dtype="<u4").tobytes()
        self.packed.update(zip(unknown, [b"".join([ids[p] for p in part]) for part in parts]))
        return [b"".join(map(self.packed.__getitem__, units)) for units in cut]


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """Token bytes to rank from a file of lines with base64 token and rank."""
    with open(rank_file, "rb") as lines:
        return parse_ranks(lines.read())


def parse_ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


@lru_cache(maxsize=1)
def _text_encoder(content: bytes) -> TextEncoder:
    """Kept by a worker process from task to task."""
    return TextEncoder(BatchEncoder(parse_ranks(content)))


def encode_documents(docs: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """(doc_id, n_tokens, ids, decoded) of every document.

    ids holds the tokens as little-endian unsigned 32-bit integers, decoded the bytes that
    decoding them gives back. Null and empty texts have no tokens. Special tokens are not used:
    their strings are ordinary text. ``rank_file`` is read where the job is started.
    """
    with open(rank_file, "rb") as lines:
        content = lines.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _text_encoder(content)
        token = encoder.encoder.tokens.__getitem__
        for batch in batches:
            for part in _slices(batch):
                ids = encoder.encode([t or "" for t in part.column(1).to_pylist()])
                decoded = [b"".join(map(token, np.frombuffer(x, dtype="<u4").tolist())) for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(x) // 4 for x in ids], type=pa.int64()),
                     pa.array(ids, type=pa.binary()), pa.array(decoded, type=pa.binary())],
                    ["doc_id", "n_tokens", "ids", "decoded"])

    return docs.select("doc_id", F.col(text).cast("string")).mapInArrow(
        run, "doc_id long, n_tokens long, ids binary, decoded binary")


def _slices(batch: pa.RecordBatch, size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of about ``size`` bytes of text, a row at least."""
    total = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        base = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, base + size)))
        yield batch.slice(start, end - start)
        start = end
