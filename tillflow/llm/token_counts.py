"""Token counts of whole texts without moving their words between machines.

A first pass finds the corpus's frequent pre-tokens: every task counts its own and passes on only
its most frequent ones. Their lengths in tokens, a table of bounded size, are broadcast. In the
second pass a text's pre-tokens are looked up there, then in the worker's own cache, and only what
neither knows is encoded. The tables decide how fast the counts come, never what they are.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

FREQUENT = 50_000
REMEMBERED = 250_000
#: White space as byte-level pre-tokenizing knows it.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space next to white space or at either end of a text, or other than spaces and line ends.
_IRREGULAR = re.compile(rf"[{_SPACE}]{{2}}|^[{_SPACE}]|[{_SPACE}]\Z|[^\S \n]")
#: A word with the space before it; or a run of white space, less its last character before a word.
_PARTS = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]")


def units(text: str) -> list[str]:
    """Parts of a text that byte-level pre-tokenizing never joins.

    A word led by a space is given without it, every other part with a line end before it.
    """
    if not text:
        return []
    if _IRREGULAR.search(text):
        return [part[1:] if part[0] == " " and not part[-1].isspace() else "\n" + part for part in _PARTS.findall(text)]
    return ("\n" + text.replace("\n", " \n\n \n")).split(" ")


class Lengths(dict):
    """Part of a text, as `units` gives it -> its number of tokens; forgets all when full."""

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.frequent: dict[str, int] = {}
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def of(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> int:
        n = self.of(word[1:] if word[0] == "\n" else " " + word)
        if len(self) >= REMEMBERED:
            self.clear()
            self.update(self.frequent)
        if len(word) <= 64:
            self[word] = n
        return n

    def count(self, text: str) -> int:
        if any(token in text for token in self.added):  # white space beside such a token splits differently
            return self.of(text)
        return sum(map(self.__getitem__, units(text)))


@lru_cache(maxsize=2)
def _lengths(definition: str) -> Lengths:
    return Lengths(definition)


def frequent_words(docs: DataFrame, text: str = "text", most: int = FREQUENT) -> DataFrame:
    """(word, n): up to `most` frequent words of all texts, from each task's own most frequent."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for value in batch.column("text").to_pylist():
                seen.update(units(value or ""))
                if len(seen) > 20 * most:  # what is frequent stays
                    seen = Counter(dict(seen.most_common(most)))
        top = [(w, n) for w, n in seen.most_common(most // 10) if len(w) <= 64]
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["word", "n"])

    found = docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(most)


def count_tokens(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, n_tokens) of every whole text, as the tokenizers library counts them.

    For byte-level vocabularies. No special tokens are added; their strings inside a text count as
    the library's default has it. Null and empty texts have no tokens. Repeated rows stay repeated.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    tokenizer = Lengths(definition)
    frequent = {r.word: tokenizer[r.word] for r in frequent_words(docs, text).collect()}
    table = docs.sparkSession.sparkContext.broadcast((definition, frequent))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, frequent = table.value
        lengths = _lengths(definition)
        if lengths.frequent is not frequent:
            lengths.frequent = frequent
            lengths.update(frequent)
        for batch in batches:
            n = [lengths.count(value or "") for value in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("n_bytes"), pa.array(n, pa.int64())], ["key", "n_bytes", "n_tokens"])

    n_bytes = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    rows = docs.select(F.col(key).alias("key"), n_bytes.alias("n_bytes"), F.col(text).alias("text"))
    key_type = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(count, f"key {key_type}, n_bytes long, n_tokens long").withColumnRenamed("key", key)
