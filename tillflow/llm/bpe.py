"""Byte-pair encoding and decoding of whole documents; long ones are encoded in parallel.

A long text is halved until its parts are short. A cut at white space needs no repair. A stretch
without white space is cut anywhere, its parts are encoded apart, and at each join a window of
tokens around the cut is encoded again, growing until its first and its last token are those that
the two sides already had. Neighbouring tokens then all fit, which makes the result the very
encoding of the unbroken stretch.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillflow.llm.common import slices, stored
from tillflow.llm.wordpieces import word_ids

PART_CHARS = 32_768


def encode(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text",
           part_chars: int = PART_CHARS) -> DataFrame:
    """(key, ids): the token ids of every whole text, as the tokenizers library gives them.

    No special tokens are added; their strings inside a text count as the library's default has
    it. Null texts are empty and have no ids. Repeated rows stay repeated, a null key stays null,
    and other columns of `docs` are not read. Texts over `part_chars` characters are encoded in
    parts by many tasks; a document's parts meet again in one row. For this the long texts are stored
    with a number each, as rows that are computed twice may be numbered differently.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    key_type = rows.schema["key"].dataType.simpleString()

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(definition.value)
        for batch in slices(batches):
            found = [words.encode(t) for t in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *(len(x) // 4 for x in found)], dtype="int32")
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), "<i4")))
            yield pa.RecordBatch.from_arrays([batch.column("key"), ids], ["key", "ids"])

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        halving = _halving(definition.value)
        for frame in frames:
            for row in frame.itertuples(index=False):
                parts = [(n, *part) for n, part in enumerate(halving.parts(row.text, part_chars))]
                yield pd.DataFrame(parts, columns=["n", "kind", "part"]).assign(row=row.row)

    def encode_parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        halving = _halving(definition.value)
        for frame in frames:
            ids = [halving.encode(kind, part) for kind, part in zip(frame.kind, frame.part, strict=True)]
            yield pd.DataFrame({"row": frame.row, "n": frame.n, "kind": frame.kind, "ids": ids})

    def join_parts(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("n")
        ids = _halving(definition.value).joined(list(zip(frame.kind, frame.ids, strict=True)))
        return pd.DataFrame({"row": frame.row.iloc[:1], "ids": [ids]})

    short = rows.where(F.length("text") <= part_chars).mapInArrow(whole, f"key {key_type}, ids array<int>")
    long = stored(rows.where(F.length("text") > part_chars).withColumn("row", F.monotonically_increasing_id()), "bpe-long-texts")
    parts = long.select("row", "text").mapInPandas(cut, "row long, n int, kind string, part string")
    joined = (
        parts.repartition("row", "n").mapInPandas(encode_parts, "row long, n int, kind string, ids array<int>")
        .groupBy("row").applyInPandas(join_parts, "row long, ids array<int>")
    )
    # A text of nothing but white space may have no parts.
    found = long.select("key", "row").join(joined, "row", "left").select("key", F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))
    return short.unionByName(found).withColumnRenamed("key", key)


def decode(tokens: DataFrame, tokenizer_file: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """`tokens` with the column `text`: what the library's decoder makes of each row's ids.

    Special tokens are kept. Null or empty ids give an empty text; a column already named as
    `text` is replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = tokens.sparkSession.sparkContext.broadcast(file.read())
    kept = tokens.drop(text)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_ids(definition.value).tokenizer
        for batch in slices(batches):
            texts = [tokenizer.decode(x or [], skip_special_tokens=False) for x in batch.column(ids).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, text])

    schema = kept.select("*", F.lit("").alias(text)).schema
    return kept.mapInArrow(decoded, schema)


class Halving:
    """Cuts long texts in halves, encodes the parts and joins their ids without a trace."""

    def __init__(self, definition: str):
        self.words = word_ids(definition)
        self.tokenizer = self.words.tokenizer
        inner = json.loads(definition)
        self.suffix = inner["model"].get("end_of_word_suffix") or ""
        inner["model"]["end_of_word_suffix"] = None
        self.ending, self.inner = self.tokenizer.model, Tokenizer.from_str(json.dumps(inner)).model
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(f"({'|'.join(special)})" if special else "(?!)()")

    def parts(self, text: str, most: int) -> Iterator[tuple[str, str]]:
        """(kind, part) in text order: `text`, or pieces of one pre-token, `inner` ones and its `ending`."""
        if len(text) <= most:
            yield "text", text
            return
        middle = len(text) // 2
        before, after = text.rfind(" ", 0, middle), text.find(" ", middle)
        if before > 0 or 0 <= after < len(text) - 1:
            cut = before if before > 0 and (after < 0 or middle - before <= after - middle) else after + 1
            yield from self.parts(text[:cut], most)
            yield from self.parts(text[cut:], most)
            return
        for piece in self.special.split(text):
            if self.special.fullmatch(piece):
                yield "text", piece
            elif piece:
                normal = self.tokenizer.normalizer.normalize_str(piece) if self.tokenizer.normalizer else piece
                for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal):
                    *inner, ending = self.halves(word, most)
                    yield from (("inner", x) for x in inner)
                    yield "ending", ending

    def halves(self, word: str, most: int) -> list[str]:
        if len(word) <= most:
            return [word]
        middle = len(word) // 2
        return self.halves(word[:middle], most) + self.halves(word[middle:], most)

    def encode(self, kind: str, part: str) -> np.ndarray:
        if kind == "text":
            return np.frombuffer(self.words.encode(part), "<i4")
        model = self.inner if kind == "inner" else self.ending
        return np.array([t.id for t in model.tokenize(part)], "<i4")

    def joined(self, parts: list[tuple[str, np.ndarray]]) -> np.ndarray:
        """The ids of a whole text from those of its parts; pieces of a pre-token are joined pairwise."""
        done, open_word = [], []
        for kind, ids in parts:
            if kind == "text":
                done.append(ids)
                continue
            open_word.append(list(ids))
            if kind == "ending":
                done.append(np.array(self.tree(open_word, True), "<i4"))
                open_word = []
        return np.concatenate(done)

    def tree(self, pieces: list[list[int]], ends: bool) -> list[int]:
        if len(pieces) == 1:
            return pieces[0]
        middle = len(pieces) // 2
        return self.join(self.tree(pieces[:middle], False), self.tree(pieces[middle:], ends), ends)

    def join(self, left: list[int], right: list[int], ends: bool, window: int = 4) -> list[int]:
        while True:
            a, b = left[-window:], right[:window]
            at_end = ends and window >= len(right)
            spelled = "".join(map(self.ending.id_to_token, a + b))
            spelled = spelled.removesuffix(self.suffix) if at_end else spelled
            new = [t.id for t in (self.ending if at_end else self.inner).tokenize(spelled)]
            if (window >= len(left) or new[0] == a[0]) and (window >= len(right) or new[-1] == b[-1]):
                return left[:-window] + new + right[window:]
            window *= 2


@lru_cache(maxsize=2)
def _halving(definition: str) -> Halving:
    return Halving(definition)
