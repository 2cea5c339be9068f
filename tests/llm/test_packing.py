import os
import random
import struct
import tracemalloc
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from depotlens.llm import packing
from tests.llm.documents import empty_frame, odd_documents, odd_frame, prose

FOLDER = os.environ["TOKENIZER_DIR"]


def test_pieces_make_up_every_document_and_sequence(spark):
    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    pieces = packing.pack_sequences(odd_frame(spark), FOLDER, group_size=10).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        sequences[p.sequence_id].append((p.offset, p.length))
        documents[p.doc_id].append((p.start, p.ids))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    for doc_id, text, *_ in odd_documents():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        times = sum(row[0] == doc_id for row in odd_documents())
        found = b"".join(part for _, part in sorted(set(documents[doc_id])))
        assert found == struct.pack(f"<{len(ids)}I", *ids)
        assert sum(len(part) for _, part in documents[doc_id]) == 4 * len(ids) * times


def test_little_padding(spark):
    chance = random.Random(3)
    rows = [(k, " ".join(prose(k, chance.randrange(1, 900)))) for k in range(400)]
    pieces = packing.pack_sequences(spark.createDataFrame(rows, "doc_id long, text string"), FOLDER)
    used, count = pieces.selectExpr("sum(length)", "count(distinct sequence_id)").first()
    assert used > 0.98 * 2048 * count


@pytest.mark.parametrize("seed", range(20))
def test_tree_finds_the_first_bin_with_room(seed):
    chance = random.Random(seed)
    sizes = [chance.randrange(1, 50) for _ in range(chance.randrange(0, 80))]
    free, expected = [], {}
    for item in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        at = next((k for k, room in enumerate(free) if room >= sizes[item]), len(free))
        free += [50] * (at == len(free))
        free[at] -= sizes[item]
        expected[item] = at
    assert packing.first_fit_decreasing(sizes, 50) == [expected[k] for k in range(len(sizes))]


def test_empty_table(spark):
    assert packing.pack_sequences(empty_frame(spark), FOLDER).count() == 0


def test_an_encoder_takes_its_words_with_it():
    """Workers are used again by later steps, which need the memory."""
    packing._encoder(FOLDER)("once")
    tracemalloc.start()
    packing._encoder(FOLDER)(" ".join(f"word{k}" for k in range(20_000)))
    left = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert left < 1e6
