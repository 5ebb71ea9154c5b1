"""Byte-level BPE encoding and decoding of whole texts.

The text is split into words, and each distinct word is merged with a segment
tree over its adjacent pairs: a leaf holds the rank of the pair that starts
there, and the root the lowest rank with the leftmost position. Each merge
rewrites three leaves and their ancestors, until the root holds no pair. The
trees of many words of similar length are kept in one matrix and merged together.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickflow.llm.slices import slices

NO_PAIR = np.int64(2**62)

# Words that a worker keeps encoded before it starts afresh.
KNOWN_WORDS = 400_000

# Tree leaves held at once.
SLICE_LEAVES = 2**18

# Latin letters, digits and common punctuation, where the expression below splits as the library does.
PLAIN = re.compile(r"[\x00-\x1b -ɏ‐-‧‰-⁞]*")
LETTERS = r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-ɏ"
NUMBERS = r"0-9\xb2\xb3\xb9\xbc-\xbe"
PLAIN_WORDS = re.compile(
    rf"'(?:[stmd]|re|ve|ll)| ?[{LETTERS}]+| ?[{NUMBERS}]+| ?[^\s{LETTERS}{NUMBERS}]+|\s+(?!\S)|\s+"
)


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class ByteBpe:
    """Encoder and decoder for a byte-level BPE vocabulary in the tokenizers library's JSON format."""

    def __init__(self, definition: str):
        described = json.loads(definition)
        vocabulary = described["model"]["vocab"]
        self.split_words = Tokenizer.from_str(definition).pre_tokenizer.pre_tokenize_str
        self.added = {t["content"]: np.uint32(t["id"]).tobytes() for t in described["added_tokens"]}
        contents = sorted(self.added, key=len, reverse=True)
        self.added_pattern = re.compile(f"({'|'.join(map(re.escape, contents))})") if contents else None

        characters = byte_characters()
        self.of_byte = np.array([vocabulary[characters[b]] for b in range(256)], dtype=np.int64)
        as_byte = {c: b for b, c in characters.items()}
        self.of_id = {i: bytes(as_byte[c] for c in token) for token, i in vocabulary.items()}
        self.of_id |= {t["id"]: t["content"].encode() for t in described["added_tokens"]}

        merges = [m.split(" ") if isinstance(m, str) else m for m in described["model"]["merges"]]
        keys = np.array([(vocabulary[a] << 32) + vocabulary[b] for a, b in merges], dtype=np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], dtype=np.int64)
        self.rank_of_key = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank_of_key]
        self.known: dict[str, bytes] = {}

    def pairs(self, left: np.ndarray, right: np.ndarray, position: np.ndarray, width: int) -> np.ndarray:
        """Leaf values: rank and position of each mergeable pair, in one number that sorts by both."""
        key = (left << 32) + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        found = (self.keys[at] == key) & (left >= 0) & (right >= 0)
        return np.where(found, self.rank_of_key[at] * width + position, NO_PAIR)

    def merge(self, words: list[bytes], width: int) -> list[bytes]:
        """Token ids of words of fewer than ``width`` bytes; ``width`` is a power of two."""
        n, places = len(words), np.arange(width)
        sizes = np.array([len(w) for w in words])
        token = np.full((n, width), -1, dtype=np.int64)
        token[places < sizes[:, None]] = self.of_byte[np.frombuffer(b"".join(words), dtype=np.uint8)]
        following = np.tile(places + 1, (n, 1))
        preceding = np.tile(places - 1, (n, 1))

        tree = np.full((n, 2 * width), NO_PAIR)
        tree[:, width:-1] = self.pairs(token[:, :-1], token[:, 1:], places[:-1], width)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2

        word = np.flatnonzero(tree[:, 1] < NO_PAIR)
        while len(word):
            rank, left = np.divmod(tree[word, 1], width)
            right = following[word, left]
            after = following[word, right]
            before = preceding[word, left]
            token[word, left] = self.merged[rank]
            token[word, right] = -1
            following[word, left] = after
            preceding[word, after] = left
            tree[word, width + right] = NO_PAIR
            tree[word, width + left] = self.pairs(token[word, left], token[word, after], left, width)
            inner = before >= 0
            tree[word[inner], width + before[inner]] = self.pairs(
                token[word[inner], before[inner]], token[word[inner], left[inner]], before[inner], width
            )
            for leaf in (right, left, np.maximum(before, 0)):
                node = (width + leaf) // 2
                while node[0]:
                    tree[word, node] = np.minimum(tree[word, 2 * node], tree[word, 2 * node + 1])
                    node //= 2
            word = word[tree[word, 1] < NO_PAIR]
        kept = token >= 0
        ends = np.cumsum(kept.sum(axis=1)) * 4
        ids = token[kept].astype("<u4").tobytes()
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def learn(self, words: Iterable[str]) -> None:
        """Encode words that aren't known yet, those of similar length together."""
        by_width: dict[int, list[str]] = {}
        for word in words:
            by_width.setdefault(max(8, 1 << len(word.encode()).bit_length()), []).append(word)
        for width, group in by_width.items():
            step = max(1, SLICE_LEAVES // width)
            for i in range(0, len(group), step):
                part = group[i : i + step]
                self.known.update(zip(part, self.merge([w.encode() for w in part], width)))

    def words(self, text: str) -> list[str]:
        if PLAIN.fullmatch(text):
            return PLAIN_WORDS.findall(text)
        return [text[a:b] for _, (a, b) in self.split_words(text)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as little-endian unsigned 32-bit integers."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        split = []
        for text in texts:
            parts = self.added_pattern.split(text) if self.added_pattern else [text]
            split.append([(self.words(part), parts[i + 1 : i + 2]) for i, part in enumerate(parts) if i % 2 == 0])
        self.learn({w for doc in split for words, _ in doc for w in words} - self.known.keys())
        ids = self.known.__getitem__
        return [
            b"".join(b"".join(map(ids, words)) + b"".join(map(self.added.__getitem__, added)) for words, added in doc)
            for doc in split
        ]

    def decode(self, ids: bytes) -> str:
        """The text of token ids; bytes that aren't valid UTF-8 become replacement characters."""
        tokens = np.frombuffer(ids, dtype="<u4").tolist()
        return b"".join(map(self.of_id.__getitem__, tokens)).decode("utf-8", "replace")


def tokenize(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode it again.

    Returns one row per input row: the id, ``token_ids`` (little-endian
    unsigned 32-bit integers, as in token files) and ``decoded``. Strings of
    added tokens in a text become those tokens. Null and empty texts give no
    tokens and an empty text. Repeated rows and null ids are encoded like any
    other row. Other columns are ignored. The tokenizer file is read here and
    sent to the tasks.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(definition.value)
        for batch in batches:
            for part in slices(batch, "_text"):
                ids = bpe.encode(part["_text"].to_pylist())
                texts = [bpe.decode(i) for i in ids]
                yield pa.RecordBatch.from_arrays(
                    [part["_id"], pa.array(ids, pa.binary()), pa.array(texts, pa.string())],
                    [id_col, "token_ids", "decoded"],
                )

    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    id_type = rows.schema["_id"].dataType.simpleString()
    return rows.mapInArrow(encoded, f"`{id_col}` {id_type}, token_ids binary, decoded string")
