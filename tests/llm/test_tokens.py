"""Encoding, packing and counting agree with the tokenizers library on awkward texts."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillflow.llm import bpe, packing, token_counts

TEXTS = [None, "", " ", "A short text, isn't it?", "Ünïcode 中文 🙂 text\twith\r\nlines", "x" * 5000, "ab1!" * 3000, "word " * 4000, "<|endoftext|> inside", "same", "same", "  two  spaces \n\n end "]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "other") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string").repartition(3)


@pytest.mark.parametrize("part_chars", [97, 32_768])
def test_encode_and_decode_round_trip(docs, word_vocabulary, part_chars):
    library = Tokenizer.from_file(word_vocabulary)
    rows = bpe.decode(bpe.encode(docs, word_vocabulary, part_chars=part_chars), word_vocabulary).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_long_texts_without_words_or_in_shuffled_rows_stay(spark, word_vocabulary):
    library = Tokenizer.from_file(word_vocabulary)
    texts = ["\n" * 40_000, "\t\n" * 20_000, " " * 40_000, "\n" * 40_000 + "end", *(f"{i} word" * 5000 for i in range(8))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").orderBy(F.rand())
    found = {r.doc_id: r.ids for r in bpe.encode(docs, word_vocabulary).collect()}
    assert found == {i: library.encode(t, add_special_tokens=False).ids for i, t in enumerate(texts)}


def test_token_counts(docs, byte_vocabulary):
    library = Tokenizer.from_file(byte_vocabulary)
    for row in token_counts.count_tokens(docs, byte_vocabulary).collect():
        text = TEXTS[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))


def test_counts_of_parts_between_any_white_space(byte_vocabulary):
    library, lengths, chance = Tokenizer.from_file(byte_vocabulary), token_counts.Lengths(open(byte_vocabulary, encoding="utf-8").read()), random.Random(2)
    pieces = ["word", "don't", "'s", "12", "é中", "!?", " ", " ", "  ", "\n", "\n\n", "\t", "\r\n", "\x1c", "\x85", "\xa0", "\u2003", "\u200b", "\u3000", "<|endoftext|>"]
    for size in range(3000):
        text = "".join(chance.choices(pieces[: -1 if size % 9 else None], k=size % 12))
        assert lengths.count(text) == len(library.encode(text, add_special_tokens=False).ids), repr(text)
    assert not any(" " in part for part in token_counts.units("two  spaces\n\nand a\tblank line \n") if part[0] != "\n")


def test_packed_pieces_fill_sequences_without_gaps(docs, word_vocabulary):
    library, capacity = Tokenizer.from_file(word_vocabulary), 64
    rows = packing.pack(packing.token_pieces(docs, word_vocabulary, capacity), capacity).toPandas()
    for doc_id, pieces in rows.sort_values("piece").groupby("doc_id"):
        ids = np.array([*library.encode(TEXTS[doc_id] or "", add_special_tokens=False).ids, packing.END_ID], "<u4")
        assert pieces.length.sum() == len(ids)
        assert [zlib.crc32(ids[s : s + n].tobytes()) for s, n in zip(pieces.start, pieces.length, strict=True)] == pieces.ids_crc32.tolist()
    rows = rows.sort_values(["sequence_id", "offset"])
    ends = rows.groupby("sequence_id").length.cumsum()
    assert (ends - rows.length == rows.offset).all() and ends.max() <= capacity
    assert rows.sequence_id.nunique() <= 1.1 * rows.length.sum() / capacity + 1


def test_plan_places_every_piece_once():
    histogram = {5: 40, 33: 17, 34: 9, 50: 12, 64: 3, 1: 25, 20: 31}
    sequences = packing.plan(histogram, 64)
    placed = {n: sum(count * lengths.count(n) for count, lengths in sequences) for n in histogram}
    assert placed == histogram and max(sum(lengths) for _, lengths in sequences) <= 64


def test_empty_table(spark, word_vocabulary, byte_vocabulary):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode(none, word_vocabulary).count() == 0
    assert token_counts.count_tokens(none, byte_vocabulary).count() == 0
    assert packing.pack(packing.token_pieces(none, word_vocabulary)).count() == 0
