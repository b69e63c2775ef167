"""Token ids, packed sequences and token files against the tokenizer itself."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from riskfold.llm.packing import pack_documents, plan_packing
from riskfold.llm.queries import tokenizer_definition
from riskfold.llm.token_files import read_token_files, token_checksums, token_starts, write_token_files
from riskfold.llm.tokens import WordTokenizer
from riskfold.session import new_run_dir

TEXTS = [
    "",
    None,
    "Plain words, plain words.",
    "Don't <|endoftext|> <|ENDOFTEXT|> it's A.B..c ...!?x'S",
    "ΑΣΣ ΟΔΟΣ. İstanbul é é ́x 한국어 \x1c a\x1cb c\xa0d 12ab3",
    "it''s 'tis rock'n'roll's!!' __a__ “quoted” word”. naïve—dash",
    "long " * 700 + "tail",
    "Plain words, plain words.",
]


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_str(tokenizer_definition())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i if i != 5 else None, text, "other") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, length string")


def test_words_give_the_same_ids_as_whole_texts(plain):
    tokenizer = WordTokenizer(tokenizer_definition(), max_words=5)
    for text in TEXTS * 2:
        assert np.frombuffer(tokenizer.encode((text or "").encode()), "<u4").tolist() == plain(text)


@pytest.mark.parametrize("capacity", [9, 30, 2048])
def test_a_plan_places_every_piece_once_without_gaps(capacity):
    lengths = [1 + (i * i * 7919) % capacity for i in range(2500)]
    places, sequences = defaultdict(set), defaultdict(list)
    for run in plan_packing(dict(Counter(lengths)), capacity):
        for i in range(run.pieces):
            places[run.length].add(run.first_rank + i)
            sequences[run.first_sequence + i].append((run.offset, run.length))
    assert {n: len(ranks) for n, ranks in places.items()} == Counter(lengths)
    assert sorted(sequences) == list(range(len(sequences)))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(sequences) <= 1.1 * sum(lengths) / capacity + 1


def test_packed_pieces_hold_each_document(documents, plain):
    rows = pack_documents(documents, tokenizer_definition(), capacity=64).collect()
    pieces = defaultdict(list)
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (len(ids), zlib.crc32(row.ids)) == (row.length, row.ids_crc32)
        pieces[row.doc_id].append((row.start, ids))
    for number, text in enumerate(TEXTS):
        parts = sorted(pieces[number if number != 5 else None])
        assert sum((ids for _, ids in parts), []) == plain(text) + [0]
        assert all(start % 64 == 0 for start, _ in parts)
    filled = defaultdict(int)
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled[row.sequence_id]
        filled[row.sequence_id] += row.length
    assert max(filled.values()) <= 64


def test_token_files_return_what_was_written(spark, documents, plain):
    path = new_run_dir(spark, "token_files_test")
    write_token_files(documents, path, tokenizer_definition())
    rows = {row.doc_id: row for row in read_token_files(spark, path).collect()}
    sums = {row.doc_id: row for row in token_checksums(read_token_files(spark, path)).collect()}
    start = 0
    for number in [None, *(i for i in range(len(TEXTS)) if i != 5)]:
        expected = plain(TEXTS[5 if number is None else number]) + [1]
        assert (rows[number].start, rows[number].ids) == (start, expected)
        assert sums[number].ids_crc32 == zlib.crc32(np.array(expected, "<u4").tobytes())
        start += len(expected)
    assert {r.doc_id: r.start for r in token_starts(spark, path).collect()} == {k: r.start for k, r in rows.items()}


def test_an_empty_table_gives_no_rows(spark, documents):
    path = new_run_dir(spark, "token_files_test")
    write_token_files(documents.limit(0), path, tokenizer_definition())
    assert read_token_files(spark, path).count() == 0
    assert pack_documents(documents.limit(0), tokenizer_definition()).count() == 0


def test_the_tokenizer_folder_is_a_parameter():
    assert tokenizer_definition(os.environ["TOKENIZER_DIR"]) == tokenizer_definition()


def test_packing_leaves_no_tokenizer_in_the_workers(spark, documents):
    pack_documents(documents, tokenizer_definition(), words=12_345).count()

    def kept(batches):
        from riskfold.llm.tokens import _tokenizers

        for batch in batches:
            yield batch.assign(id=sum(words == 12_345 for _, words in _tokenizers))

    assert spark.range(100, numPartitions=8).mapInPandas(kept, "id long").where("id > 0").count() == 0
