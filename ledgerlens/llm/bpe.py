"""Byte-pair encoding and decoding of whole corpora with a public tokenizer's vocabulary.

A text's encoding is built from its words', and equal words are encoded once.
The distinct words of a slice of documents go into a trie. A depth-first walk
keeps, for every prefix on the way, the *last* token of that prefix's
encoding, so words with a common beginning share its work:

* the encoding of a prefix is some token that ends it, preceded by the encoding
  of what comes before that token;
* two tokens may stand side by side only if no merge joins them across their
  border before each is complete, which depends on these two tokens alone.

Exactly one token passes at each step, and following the last tokens back from
a word's end gives its encoding. Documents never leave their task: there is no
shuffle, and what a task remembers about words is bounded.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import text as tx

#: Added to the code of a word's last symbol, so that no word begins another one.
LAST = 0x10000
#: Rows encoded together, and how many distinct words and token pairs a task remembers.
SLICE_ROWS, KNOWN_WORDS, KNOWN_PAIRS = 500, 200_000, 500_000
NEVER = 1 << 60
#: Stands for the token before a word's first one.
START = 1 << 31
_ENCODED = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32()))])
_DECODED = pa.schema([*_ENCODED, ("text", pa.string())])


def _mark(word: str) -> str:
    return word[:-1] + chr(ord(word[-1]) + LAST)


class Vocabulary:
    """Tokens, merges and word rules of a tokenizer file (JSON) whose BPE model marks word ends."""

    def __init__(self, definition: str):
        rules = json.loads(definition)
        model = rules["model"]
        end = model.get("end_of_word_suffix")
        plain = not any(a["lstrip"] or a["rstrip"] or a["single_word"] or a["normalized"] or re.search(r"\s", a["content"])
                        for a in rules["added_tokens"])
        if model["type"] != "BPE" or not end or model.get("dropout") or rules["decoder"] or not plain:
            raise ValueError("only BPE files with a word-end mark, no decoder and plain special tokens are supported")
        library = Tokenizer.from_str(definition)
        self._normalize = library.normalizer.normalize_str if library.normalizer else str
        self._split = library.pre_tokenizer.pre_tokenize_str
        special = {a["content"]: a["id"] for a in rules["added_tokens"]}
        self.special = {t.encode(): array("i", [i]).tobytes() for t, i in special.items()}
        self._special = re.compile(b"(" + b"|".join(map(re.escape, self.special)) + b")") if special else None
        self.strings = {i: t for t, i in (model["vocab"] | special).items()}
        self.ids = {_mark(t[:-len(end)]) if t.endswith(end) else t: i for t, i in model["vocab"].items()}
        self.sizes = {i: len(t) for t, i in self.ids.items()}
        self._rank, self._halves = {}, {}
        self.pairs: dict[int, bool] = {}
        #: Ids, as 32-bit integers, of texts without white space and of words that this process has met.
        self.known: dict[bytes, bytes] = {}
        self.tokens: dict[str, bytes] = {}

        known = model["vocab"]
        for rank, pair in enumerate(model["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            a, b, whole = known[a], known[b], known[a + b]
            self._rank[a, b] = rank
            self._halves[whole] = (a, b, rank)
        # Tokens that other merges would break up on the way are never part of an encoding.
        broken = set()
        for whole, (a, b, rank) in self._halves.items():
            if a in broken or b in broken or self._crossed(a, b, rank):
                broken.add(whole)
        self.ids = {t: i for t, i in self.ids.items() if i not in broken}
        self.begins = {t[:i + 1] for t in self.ids for i in range(len(t))}

    def _border(self, token: int, side: int, until: int) -> list[tuple[int, int]]:
        """The symbols that stand at one side of a token while it forms, each with the merge that ends it."""
        found = [(token, until)]
        while token in self._halves:
            until = self._halves[token][2]
            token = self._halves[token][side]
            found.append((token, until))
        return found

    def _crossed(self, a: int, b: int, until: int) -> bool:
        """Whether a merge earlier than ``until`` joins symbols across the border of two tokens."""
        right = self._border(b, 0, until)
        for x, x_until in self._border(a, 1, until):
            for y, y_until in right:
                rank = self._rank.get((x, y), NEVER)
                # Of equal merges the leftmost goes first.
                if rank < x_until and rank <= y_until and rank < until:
                    return True
        return False

    def may_follow(self, pair: int) -> bool:
        """Whether the token in the low 32 bits can stand right after the one above them in an encoding."""
        if len(self.pairs) > KNOWN_PAIRS:
            self.pairs.clear()
        a, b = pair >> 32, pair & 0xFFFFFFFF
        self.pairs[pair] = a == START or not self._crossed(a, b, NEVER)
        return self.pairs[pair]

    def cut(self, text: bytes) -> list[bytes]:
        """A text's parts between ASCII white space and around special tokens; no word goes beyond one."""
        parts = text.split()
        if self._special and self._special.search(text):
            parts = [p for part in parts for p in self._special.split(part) if p]
        return parts

    def words(self, texts: list[str]) -> list[list[str]]:
        """The words of each text, their last symbols marked."""
        # Printable ASCII keeps its length, so such texts share one call and are told apart by their places.
        plain = [i for i, t in enumerate(texts) if t.isascii() and t.isprintable()]
        found = [[] if t.isascii() and t.isprintable() else
                 [_mark(w) for w, _ in self._split(self._normalize(t))] for t in texts]
        ends = accumulate(len(texts[i]) + 1 for i in plain)
        end, here = 0, []
        owners = zip(ends, plain)
        for w, (start, _) in self._split(self._normalize(" ".join([texts[i] for i in plain]))):
            while start >= end:
                end, i = next(owners)
                here = found[i]
            here.append(_mark(w))
        return found


@lru_cache(maxsize=2)
def vocabulary(definition: str) -> Vocabulary:
    """The vocabulary of a tokenizer file's text, prepared once per process."""
    return Vocabulary(definition)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        yield from (b.slice(i, SLICE_ROWS) for i in range(0, b.num_rows, SLICE_ROWS))


def encode_words(words: Iterable[str], vocab: Vocabulary) -> Iterator[tuple[str, bytes]]:
    """Distinct marked words with their ids, by a depth-first walk of their trie.

    In sorted order the words are the trie's leaves from left to right. Each
    leaves the path to the one before where the two begin to differ, so the
    nodes on the current path are all that is ever kept of the trie.
    """
    ids, begins, sizes, pairs, may_follow = vocab.ids, vocab.begins, vocab.sizes, vocab.pairs, vocab.may_follow
    before = ""
    last = [START]  # last[i]: last token of the path's first i symbols
    reach = [0]  # reach[i]: first place from which a token may still go on there
    for word in sorted(words):
        depth = 0
        while before[depth:depth + 1] == word[depth]:
            depth += 1
        del last[depth + 1:], reach[depth + 1:]
        for end in range(depth + 1, len(word) + 1):
            start = reach[-1]
            while start < end and word[start:end] not in begins:
                start += 1
            reach.append(start)
            for start in range(start, end):
                token = ids.get(word[start:end])
                if token is not None:
                    pair = last[start] << 32 | token
                    if pairs[pair] if pair in pairs else may_follow(pair):
                        last.append(token)
                        break
            else:
                raise ValueError(f"the vocabulary cannot spell {word!r}")
        found, end = array("i"), len(word)
        while end:
            found.append(last[end])
            end -= sizes[last[end]]
        found.reverse()
        yield word, found.tobytes()
        before = word


def _encode(definition: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(definition)
        known, tokens = vocab.known, vocab.tokens
        for rows in _slices(batches):
            parts = [vocab.cut(raw.tobytes()) if raw is not None else [] for raw in tx.texts(rows.column("text"))]
            if len(known) > KNOWN_WORDS:
                known.clear()
                tokens.clear()
            known.update(vocab.special)
            new = list(set().union(*parts) - known.keys())
            words = vocab.words([part.decode() for part in new])
            tokens.update(encode_words(set().union(*words) - tokens.keys(), vocab))
            known.update(zip(new, (b"".join([tokens[w] for w in found]) for found in words), strict=True))
            ids = [np.frombuffer(b"".join([known[part] for part in found]), np.int32) for found in parts]
            yield tx.batch(_ENCODED, rows.column("doc_id"), tx.lists(ids, pa.int32()))
    return run


def _decode(definition: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = vocabulary(definition).strings
        spelled = [f"{strings[i]} ".encode() if i in strings else b"" for i in range(max(strings) + 2)]
        ends = np.cumsum([len(s) for s in spelled])
        starts, spelled = ends - [len(s) for s in spelled], np.frombuffer(b"".join(spelled), np.uint8)
        for rows in _slices(batches):
            ids = rows.column("ids")
            sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
            tokens = pc.fill_null(ids.flatten(), -1).to_numpy()
            tokens = np.where((tokens < 0) | (tokens >= len(ends)), len(ends) - 1, tokens)  # the last one spells nothing
            written = np.concatenate([[0], np.cumsum(ends[tokens] - starts[tokens])])[np.concatenate([[0], np.cumsum(sizes)])]
            whole = np.frombuffer(tx.pieces(spelled, starts[tokens], ends[tokens]).buffers()[2] or b"", np.uint8)
            texts = tx.pieces(whole, written[:-1], np.maximum(written[1:] - 1, written[:-1]))  # no space at the end
            yield tx.batch(_DECODED, rows.column("doc_id"), ids, texts)
    return run


def encode(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id`` and token ``ids`` for every row of ``docs`` (doc_id, text), as the tokenizers library encodes it.

    ``definition`` is the text of the tokenizer's JSON file, read once by the
    caller; no special tokens are added, but those written in a text count as
    such. Null and empty texts have no tokens. Repeated rows and ids each keep
    their row, and other columns are ignored.
    """
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(_encode(definition), "doc_id long, ids array<int>"))


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """Adds ``text``, the tokens' strings joined by spaces, to every row of ``encoded`` (doc_id, ids).

    Special tokens are kept, unknown ids are skipped, and null ids give an empty text.
    """
    return encoded.select("doc_id", "ids").mapInArrow(_decode(definition), "doc_id long, ids array<int>, text string")
