"""Byte-level BPE encoding and decoding by corpus-level merge replay.

Texts are cut by the tokenizer's split pattern, and each distinct piece of a block of
texts is encoded once.  All pieces of a block are merged together: an inverted index
leads from each mergeable pair to its places in the pieces, merges are applied in rank
order wherever they occur, and only pairs next to a merge are looked up again.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.common import read_corpus_table, whole_text

#: Split pattern of the byte-level tokenizers.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of text whose pieces are merged together.
BLOCK_CHARACTERS = 12_000_000
#: Distinct pieces remembered by a task before it starts anew.
REMEMBERED_PIECES = 1_500_000
NO_RANK = np.int64(2 ** 40)


def read_ranks(path: str) -> list[bytes]:
    """Tokens in rank order from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        ranked = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in lines if line.strip())}
    return [ranked[i] for i in range(len(ranked))]


class Vocabulary:
    """Tokens as bytes, and the rank of every pair of tokens that can merge."""

    def __init__(self, tokens: list[bytes]):
        rank = {token: i for i, token in enumerate(tokens)}
        self.size = len(tokens)
        self.of_byte = np.array([rank[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = {}
        for token, i in rank.items():
            for cut in range(1, len(token)):
                left, right = rank.get(token[:cut]), rank.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = i
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self.ranks = np.array([pairs[p] for p in self.pairs.tolist()], dtype=np.int64)
        self.bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.lengths = np.array([len(t) for t in tokens], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], NO_RANK)

    def decode(self, ids: np.ndarray) -> bytes:
        return gather(self.bytes, self.starts[ids], self.lengths[ids]).tobytes()


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[start:start + length]`` of all given ranges, one behind the other."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return values[:0]
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1])]


def replay_merges(pieces: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all pieces behind each other, and the number of tokens of each piece."""
    lengths = np.array([len(p) for p in pieces], dtype=np.int64)
    ids = vocabulary.of_byte[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
    n = len(ids)
    ends = np.cumsum(lengths)
    # One place more, which stands for "no neighbour".
    after, before = np.arange(1, n + 2), np.arange(-1, n)
    after[ends - 1] = n
    before[(ends - lengths)] = n
    before[n] = after[n] = n
    ids = np.append(ids, -1)
    rank_at = np.full(n + 1, NO_RANK)
    alive = np.ones(n + 1, dtype=bool)
    index: dict[int, list[np.ndarray]] = {}
    queue: list[int] = []

    def look_up(places: np.ndarray) -> None:
        """Rank the pairs that start at ``places`` and enter them into the index."""
        follow = after[places]
        ranks = np.where(follow < n, vocabulary.pair_ranks(ids[places], ids[follow]), NO_RANK)
        rank_at[places] = ranks
        merging = ranks < NO_RANK
        places, ranks = places[merging], ranks[merging]
        if not len(places):
            return
        order = np.argsort(ranks, kind="stable")
        places, ranks = places[order], ranks[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        bounds = [0, *cuts.tolist(), len(ranks)]
        for rank, a, b in zip(ranks[bounds[:-1]].tolist(), bounds, bounds[1:]):
            if rank in index:
                index[rank].append(places[a:b])
            else:
                index[rank] = [places[a:b]]
                heapq.heappush(queue, rank)

    look_up(np.arange(n))
    while queue:
        rank = heapq.heappop(queue)
        listed = index.pop(rank)
        places = listed[0] if len(listed) == 1 else np.unique(np.concatenate(listed))
        places = places[alive[places] & (rank_at[places] == rank)]
        if not len(places):
            continue
        chained = np.append(False, after[places[:-1]] == places[1:])
        if chained.any():
            # In a run such as "aaaa" every second pair overlaps the one before.
            at = np.arange(len(places))
            places = places[(at - np.maximum.accumulate(np.where(chained, 0, at))) % 2 == 0]
        gone = after[places]
        follow = after[gone]
        ids[places] = rank
        alive[gone] = False
        after[places] = follow
        before[follow] = places
        before[n] = n
        left = before[places]
        look_up(np.unique(np.concatenate([places, left[left < n]])))
    counts = np.add.reduceat(alive[:n].astype(np.int64), ends - lengths) if n else lengths
    return ids[:n][alive[:n]], counts


class Encoder:
    """Encodes blocks of texts and remembers the pieces it has met."""

    def __init__(self, tokens: list[bytes], pattern: str = PATTERN):
        self.vocabulary = Vocabulary(tokens)
        self.pattern = regex.compile(pattern)
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids = np.zeros(0, dtype=np.uint32)
        self.starts = self.lengths = np.zeros(0, dtype=np.int64)

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Token ids of each text, as unsigned 32-bit integers."""
        if len(self.number) > REMEMBERED_PIECES:
            self.forget()
        number, known = self.number, len(self.number)
        numbered = [np.array([number.setdefault(piece, len(number)) for piece in self.pattern.findall(text)],
                             dtype=np.int32) for text in texts]
        if len(number) > known:
            fresh = [piece.encode() for piece in list(number)[known:]]
            ids, lengths = replay_merges(fresh, self.vocabulary)
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
        for pieces in numbered:
            yield gather(self.ids, self.starts[pieces], self.lengths[pieces])


def _encode_rows(docs: DataFrame, tokens: list[bytes], returned: str,
                 row: Callable[[np.ndarray, Vocabulary], dict], id_column: str, text_column: str) -> DataFrame:
    """Encode every text; ``row`` makes the values of ``returned`` from the ids."""
    shared = docs.sparkSession.sparkContext.broadcast(tokens)  # a tokenizer's fixed vocabulary
    id_type = docs.schema[id_column].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)

        def blocks() -> Iterator[tuple[list[pa.Array], list[str]]]:
            ids, texts, characters = [], [], 0
            for batch in batches:
                for start in range(0, batch.num_rows, 1000):
                    part = batch.slice(start, 1000)
                    ids.append(part.column(0))
                    texts += part.column(1).to_pylist()
                    characters += sum(map(len, texts[-part.num_rows:]))
                    if characters > BLOCK_CHARACTERS:
                        yield ids, texts
                        ids, texts, characters = [], [], 0
            if texts:
                yield ids, texts

        for ids, texts in blocks():
            rows = [row(tokens, encoder.vocabulary) for tokens in encoder.encode(texts)]
            values = {name: [r[name] for r in rows] for name in rows[0]}
            yield pa.RecordBatch.from_pydict({"doc_id": pa.concat_arrays(ids), **values})

    return (docs.select(F.col(id_column).alias("doc_id"), whole_text(F.col(text_column)).alias("text"))
            .mapInArrow(encode, f"doc_id {id_type}, {returned}"))


def encode_texts(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every text: ``doc_id``, ``n_tokens``, ``token_ids``.

    ``ranks_path`` is read on the driver.  A null or empty text has no tokens; repeated
    rows are encoded alike; an empty table gives no rows.
    """
    return _encode_rows(docs, read_ranks(ranks_path), "n_tokens long, token_ids array<int>",
                        lambda ids, _: {"n_tokens": len(ids), "token_ids": ids.astype(np.int32)},
                        id_column, text_column)


def digest_tokens(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode and decode every text: number of tokens, digests of the ids and of the decoded bytes."""
    def digests(ids: np.ndarray, vocabulary: Vocabulary) -> dict:
        return {"n_tokens": len(ids), "ids_sha256": hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
                "decoded_sha256": hashlib.sha256(vocabulary.decode(ids)).hexdigest()}

    return _encode_rows(docs, read_ranks(ranks_path), "n_tokens long, ids_sha256 string, decoded_sha256 string",
                        digests, id_column, text_column)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of each document, to check that encoding loses nothing."""
    return digest_tokens(read_corpus_table(spark, folder, "documents"),
                         os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
