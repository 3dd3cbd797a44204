"""Byte-level BPE as SQL: encoding by a recursive query, decoding by an ordered aggregate.

Each task runs DuckDB in its own process on its own rows, with one thread and
bounded memory. Tokens are rows with their word and position. A step of the recursion
joins each token and its right neighbour with the merge table and contracts the
leftmost pair of the smallest rank in every word, until no word has such a pair.

A step works on all tokens of a word, so a word's cost grows with the square of
its length. Words of more than ``LONGEST`` bytes, such as pages without blanks, are
therefore contracted in the same order from a heap of pairs.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkvec.llm.pieces import PieceCodec, text_groups
from sparkvec.llm.shared import binaries, map_batches

#: Token rows that one recursion may produce over all of its steps.
MOST_ROWS = 500_000

#: Bytes of the longest words that the recursive query contracts.
LONGEST = 512

#: Rows are (place, id): the word's number in the upper half of ``place``, the token's position in the lower.
CONTRACT = """
WITH RECURSIVE steps(place, id, step) AS (
    SELECT place, id, 0 FROM tokens
    UNION ALL
    SELECT * FROM (
        WITH best AS (
            SELECT l.place >> 32 AS word, min((m.id::BIGINT << 32) | (l.place & 4294967295)) AS pick
            FROM steps l
            JOIN steps r ON r.place = l.place + 1
            JOIN merges m ON m.pair = (l.id::BIGINT << 16) | r.id
            GROUP BY 1
        ), chosen AS (
            SELECT word, (word << 32) | (pick & 4294967295) AS place, (pick >> 32)::INTEGER AS merged FROM best
        )
        SELECT s.place - (s.place > c.place)::BIGINT, CASE WHEN s.place = c.place THEN c.merged ELSE s.id END, s.step + 1
        FROM steps s JOIN chosen c ON c.word = s.place >> 32
        WHERE s.place <> c.place + 1 AND s.step < $most
    )
), last AS (
    SELECT place >> 32 AS word, max(step) AS step FROM steps WHERE (place & 4294967295) = 0 GROUP BY 1
)
SELECT s.place, s.id, s.step FROM steps s JOIN last l ON l.word = s.place >> 32 AND l.step = s.step ORDER BY s.place
"""

#: One thread runs this, so the sorted rows reach the aggregate in their order.
DECODE = """
SELECT string_agg(text, '') AS text
FROM (SELECT t.word, v.text FROM tokens t JOIN vocabulary v USING (id) ORDER BY t.pos)
GROUP BY word ORDER BY word
"""


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: base64 and a number on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


class SqlBpe:
    """Encoder and decoder over one rank table of fewer than 65,536 tokens."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs, merged = [], []
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs.append(left << 16 | right)
                    merged.append(rank)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB", "temp_directory": ""})
        self.db.register("source", pa.table({"pair": pa.array(pairs, pa.int64()), "id": pa.array(merged, pa.int32())}))
        self.db.execute("CREATE TABLE merges AS SELECT * FROM source")
        # Bytes are the characters of the same numbers, as tokens may cut a character.
        self.db.register("source", pa.table({"id": pa.array(list(ranks.values()), pa.int32()), "text": [t.decode("latin-1") for t in ranks]}))
        self.db.execute("CREATE TABLE vocabulary AS SELECT * FROM source")
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.codec = PieceCodec(self.encode_pieces)

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all pieces, count for each). A piece that is a token is not split."""
        raw = [p.encode() for p in pieces]
        whole = [self.ranks.get(p, -1) for p in raw]
        lengths = np.array([len(p) for p in raw])
        todo = np.flatnonzero(np.array(whole) < 0)
        out: list[np.ndarray] = [np.array([w], np.int32) for w in whole]
        for word in todo[lengths[todo] > LONGEST]:
            out[word] = self._contract_long(raw[word])
        todo = todo[lengths[todo] <= LONGEST]
        todo = todo[np.argsort(lengths[todo], kind="stable")]
        while len(todo):
            # A word of n bytes makes at most n * n / 2 rows.
            rows = np.cumsum(lengths[todo] ** 2)
            part = todo[: max(1, int(np.searchsorted(rows, MOST_ROWS)))]
            for word, ids in zip(part, self._contract([self.bytes[np.frombuffer(raw[w], np.uint8)] for w in part])):
                out[word] = ids
            todo = todo[len(part) :]
        return np.concatenate(out) if out else np.zeros(0, np.int32), np.array([len(x) for x in out])

    def _contract(self, words: list[np.ndarray]) -> list[np.ndarray]:
        """Ids of each word after all merges."""
        while True:
            lengths = np.array([len(w) for w in words])
            most = max(64, MOST_ROWS // int(lengths.sum()))
            starts = np.cumsum(lengths) - lengths
            word = np.repeat(np.arange(len(words)), lengths)
            self.db.register("tokens", pa.table({"place": (word << 32) + np.arange(len(word)) - starts[word], "id": np.concatenate(words)}))
            found = self.db.execute(CONTRACT, {"most": most}).to_arrow_table()
            ids, word = found["id"].to_numpy(), found["place"].to_numpy() >> 32
            words = np.split(ids, np.searchsorted(word, np.arange(1, len(words))))
            if int(found["step"].to_numpy().max()) < most:
                return words

    def _contract_long(self, word: bytes) -> np.ndarray:
        """Ids of one word: the pair with the smallest rank, leftmost first, comes off the heap next."""
        n = len(word)
        ids = self.bytes[np.frombuffer(word, np.uint8)].tolist()
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))

        def pair(left: int) -> tuple[int, int, int, int] | None:
            right = after[left]
            merged = self.ranks.get(self.tokens[ids[left]] + self.tokens[ids[right]]) if right < n else None
            return None if merged is None else (merged, left, ids[left], ids[right])

        heap = [found for left in range(n) if (found := pair(left))]
        heapify(heap)
        while heap:
            merged, left, *old = heappop(heap)
            right = after[left]
            if right >= n or [ids[left], ids[right]] != old:
                continue  # One of the two has been merged since.
            ids[left], ids[right], after[left] = merged, -1, after[right]
            if after[left] < n:
                before[after[left]] = left
            for start in (before[left], left):
                if start >= 0 and (found := pair(start)):
                    heappush(heap, found)
        return np.array([i for i in ids if i >= 0], np.int32)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """The bytes of each text; empty for one without ids."""
        counts = np.diff(bounds)
        word = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        self.db.register("tokens", pa.table({"word": word, "pos": np.arange(len(ids), dtype=np.int32), "id": ids.astype(np.int32)}))
        texts = iter(self.db.execute(DECODE).to_arrow_table()["text"].to_pylist())
        return [next(texts).encode("latin-1") if n else b"" for n in counts]


@cache
def sql_bpe(data: bytes) -> SqlBpe:
    """The encoder of a rank file's content, built once for each worker process."""
    return SqlBpe(parse_ranks(data))


def encode_and_decode(documents: DataFrame, ranks_path: str, *, text_col: str = "text") -> DataFrame:
    """``documents`` with the token ids of each text and what they decode to.

    Adds ``n_tokens``, ``token_ids`` (little-endian unsigned 32-bit integers)
    and ``decoded`` (the UTF-8 bytes of the text). Special tokens are ordinary
    text. A null text is encoded as an empty one, with no tokens. Repeated rows
    are encoded one by one. Columns of the added names are replaced.
    """
    added = ["n_tokens", "token_ids", "decoded"]
    kept = documents.select(*(c for c in documents.columns if c not in added))
    columns = len(kept.columns)
    # The text travels once, unless its column is one of those replaced.
    text_at, rows = (kept.columns.index(text_col), kept) if text_col in kept.columns else (columns, documents.select(*kept.columns, text_col))
    with open(ranks_path, "rb") as file:
        ranks = documents.sparkSession.sparkContext.broadcast(file.read())

    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        bpe = sql_bpe(ranks.value)
        for row, texts in text_groups(batch.column(text_at)):
            ids, bounds = bpe.codec(texts)
            own = batch.slice(row, len(texts))
            tokens = binaries(ids.astype("<u4").view(np.uint8), bounds * 4)
            decoded = pa.array(bpe.decode(ids, bounds), pa.binary())
            yield pa.RecordBatch.from_arrays([*own.columns[:columns], pa.array(np.diff(bounds)), tokens, decoded], [*own.schema.names[:columns], *added])

    schema = kept.select("*").schema.add("n_tokens", "long").add("token_ids", "binary").add("decoded", "binary")
    return map_batches(rows, convert, schema)


def token_digests(documents: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every document."""
    done = encode_and_decode(documents.select("doc_id", F.col("text").alias("source_text")), ranks_path, text_col="source_text")
    return done.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
