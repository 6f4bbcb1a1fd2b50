"""Byte-level BPE by walking a trie of distinct words.

The byte-pair encoding of a text prefix is the encoding of a shorter prefix plus
one last token, and that last token is the only one that is *compatible* with the
token before it (encoding the two together gives the two back). So a word is
encoded by finding the last token of each of its prefixes, and words that share a
prefix share that work.

Distinct words are sorted, which lists a prefix trie in depth-first order: each
word reuses the states of the path it shares with the word before it and adds
states only for its new nodes. Memory is one path plus the word list, whatever
the vocabulary of the texts.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How the byte-level scheme cuts text into words before any merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"

#: The same cut with the classes of ``re``, which is faster; it differs on the characters of ``odd_characters``.
PLAIN_WORDS = r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\w\s]|_)+|\s+(?!\S)|\s+"

#: Words remembered between batches; the memory is emptied when it is full.
REMEMBERED_WORDS = 200_000
REMEMBERED_PAIRS = 1_000_000


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file.

    Bytes that print as themselves keep their character; the others take the
    characters from code point 256 on, in byte order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def odd_characters() -> str:
    """A class of the characters that ``re`` may take for letters or white space and the byte-level scheme does not.

    All characters beyond the basic plane are in it, which keeps the test for it fast.
    """
    basic = (c for c in map(chr, range(0x10000)) if c.isalnum() and not c.isalpha() and not c.isdecimal())
    return "\x1c-\x1f" + "".join(basic) + "\U00010000-\U0010ffff"


class Vocabulary:
    """Tokens and merges of a byte-level BPE file in the ``tokenizer.json`` format."""

    def __init__(self, text: str, odd: str | None = None):
        self.odd = odd_characters() if odd is None else odd
        spec = json.loads(text)
        model = spec["model"]
        if model["type"] != "BPE" or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or spec.get("normalizer"):
            raise ValueError("only byte-level BPE files without a normalizer are supported")
        alphabet = byte_alphabet()
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        spelled = {s: i for s, i in model["vocab"].items() if s not in self.special}
        self.ids = {bytes(alphabet[c] for c in s): i for s, i in spelled.items()}
        self.bytes = {i: b for b, i in self.ids.items()} | {i: s.encode() for s, i in self.special.items()}
        self.longest = max(map(len, self.ids))
        self.merges: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = (spelled[left], spelled[right])
            self.merges[pair] = rank
            self.parts.setdefault(spelled[left + right], (rank, *pair))


class TrieEncoder:
    """Encodes words and texts; one instance serves one task and keeps frequent words."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.exact_split, self.plain_split = regex.compile(WORDS).findall, re.compile(PLAIN_WORDS).findall
        self.odd = re.compile(f"[{vocabulary.odd}]").search
        specials = sorted(vocabulary.special, key=len, reverse=True)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, specials)) + ")").split if specials else None
        self.known: dict[str, bytes] = {}
        self.pairs: dict[int, bool] = {}
        self.edges: tuple[dict, dict] = ({}, {})

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Tokens that stood at one edge of ``token`` while it was merged, each with the rank that ended it."""
        edge = self.edges[side].get(token)
        if edge is None:
            edge, part, until = [], token, float("inf")
            while part is not None:
                edge.append((part, until))
                until, *parts = self.vocabulary.parts.get(part, (until, None, None))
                part = parts[side]
            self.edges[side][token] = edge
        return edge

    def compatible(self, left: int, right: int) -> bool:
        """Whether ``left`` followed by ``right`` stays two tokens: no merge crosses their border.

        A crossing merge happens if both of its parts still stand at the border
        at its rank; at equal rank the leftmost merge goes first.
        """
        merges, facing = self.vocabulary.merges, self._edge(right, 0)
        for a, a_until in self._edge(left, 1):
            for b, b_until in facing:
                rank = merges.get((a, b))
                if rank is not None and rank < a_until and rank <= b_until:
                    return False
        return True

    def last_tokens(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, list[int], list[int]]]:
        """Walk the trie of ``words`` depth first, yielding each word with the last token of its every prefix.

        Entry ``i`` of the yielded lists belongs to the prefix of ``i`` bytes: its
        last token and where that token starts. The lists are reused: read them
        before the next step.
        """
        ids, longest, pairs = self.vocabulary.ids, self.vocabulary.longest, self.pairs
        if len(pairs) > REMEMBERED_PAIRS:
            pairs.clear()
        last, starts, before = [-1], [0], b""
        for word in sorted(words):
            shared = 0
            for a, b in zip(word, before):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :], starts[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                # Exactly one token fits, so the likely starts go first: the last token grows, or a new one begins.
                grown = starts[-1]
                for start in chain((grown, end - 1), range(grown + 1, end - 1), range(grown - 1, max(-1, end - longest - 1), -1)):
                    token = ids.get(word[start:end])
                    if token is None:
                        continue
                    if start:
                        key = last[start] << 32 | token
                        fits = pairs.get(key)
                        if fits is None:
                            fits = pairs[key] = self.compatible(last[start], token)
                        if not fits:
                            continue
                    last.append(token)
                    starts.append(start)
                    break
            before = word
            yield word, last, starts

    def learn(self, words: set[str]) -> None:
        """Encode the words not yet known, all in one walk."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        self.known.update((s, array("i", [i]).tobytes()) for s, i in self.vocabulary.special.items())
        new = {w.encode("utf-8", "surrogatepass"): w for w in words if w not in self.known}
        for word, last, starts in self.last_tokens(new):
            out, end = array("i"), len(word)
            while end:
                out.append(last[end])
                end = starts[end]
            out.reverse()
            self.known[new[word]] = out.tobytes()

    def split(self, text: str) -> list[str]:
        return self.exact_split(text) if self.odd(text) else self.plain_split(text)

    def pieces(self, text: str) -> list[str]:
        """The words of a text, special strings as pieces of their own."""
        if self.cut is None:
            return self.split(text)
        parts = self.cut(text)
        if len(parts) == 1:
            return self.split(text)
        out = []
        for i, part in enumerate(parts):
            out += [part] if i % 2 else self.split(part)
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as packed 32-bit integers."""
        pieces = [self.pieces(t) for t in texts]
        self.learn(set().union(*pieces))
        return [b"".join(map(self.known.__getitem__, p)) for p in pieces]


def blocks(texts: list[str], characters: int = 8_000_000) -> Iterator[list[str]]:
    """Consecutive texts in blocks of about so many characters, which bounds what is held at once."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= characters:
            yield block
            block, size = [], 0
    if block:
        yield block


def read_tokenizer(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The text of a tokenizer file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encoded(spark: SparkSession, text: Column, tokenizer: str) -> Column:
    """A struct of the ``ids`` of a text's tokens and the text ``decoded`` from these ids.

    ``tokenizer`` is the text of the tokenizer file. A null text counts as empty:
    no ids and an empty string. Special strings inside a text become their special
    tokens. Bytes that are no valid UTF-8 decode to replacement characters.
    """
    shared = spark.sparkContext.broadcast((tokenizer, odd_characters()))

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(*shared.value)
        encoder = TrieEncoder(vocabulary)
        spelled = [vocabulary.bytes.get(i, b"") for i in range(max(vocabulary.bytes) + 1)]
        for batch in batches:
            packed, decoded = [], []
            for block in blocks([t or "" for t in batch.to_pylist()], 2_000_000):
                for ids in encoder.encode(block):
                    packed.append(ids)
                    tokens = np.frombuffer(ids, np.int32).tolist()
                    decoded.append(b"".join(map(spelled.__getitem__, tokens)).decode("utf-8", "replace"))
            ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))
            yield pa.StructArray.from_arrays([ids, pa.array(decoded, pa.string())], ["ids", "decoded"])

    return run(text)


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "token_ids", decoded: str = "decoded_text") -> DataFrame:
    """Add the token ids of a text column and the text decoded from them.

    Columns that already have one of these two names are replaced; all others stay.
    """
    pair = encoded(docs.sparkSession, F.col(text), tokenizer)
    clash = [c for c in docs.columns if c.lower() in (ids.lower(), decoded.lower())]
    kept = docs.withColumn("__encoded", pair).drop(*[c for c in clash if c != text])
    return kept.withColumns({ids: F.col("__encoded.ids"), decoded: F.col("__encoded.decoded")}).drop("__encoded")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document of a folder and decode it again; digests of both make runs comparable."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    done = encode_texts(docs, read_tokenizer())
    return done.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )
