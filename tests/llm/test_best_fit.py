"""Best-fit packing: exact round trips, whole documents, and a search that saves sequences."""

import os
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from kerbside.llm import best_fit
from kerbside.llm.bytepieces import ByteEncoder
from kerbside.llm.packing import sequences


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], best_fit.TOKENIZER))


def test_ids_are_the_tokenizers(tokenizer, monkeypatch):
    encoder = ByteEncoder(os.path.join(os.environ["TOKENIZER_DIR"], best_fit.TOKENIZER))
    letters = "aZé ßİ́ \t\n\r\x0b\x1c\x85\xa0 ​ 'sdon't12½٣漢字🙂.,!-_<|>"
    chance = random.Random(3)
    made_up = ["".join(chance.choice(letters) for _ in range(chance.randrange(60))) for _ in range(3000)]
    made_up += ["", " ", "a <|endoftext|> b", "word " * 300_000, "x" * 2000]
    for text in made_up:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text[:80])


@pytest.fixture(scope="module")
def rows():
    """Made-up documents, among them a long one, one delivered twice and ones without text or id."""
    chance = random.Random(4)
    texts = [" ".join(["lorem", "ipsum", "42", "é"][i % 4] for i in range(chance.randrange(1, 300))) for _ in range(60)]
    return [*enumerate(texts), (5, texts[5]), (70, "long text " * 1000), (71, None), (72, ""), (None, "no id")]


def test_documents_stay_whole_and_every_token_is_placed_once(spark, rows, tokenizer):
    table = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, _rank string, piece int")
    pieces = best_fit.token_pieces(table, capacity=256).cache()
    packed = best_fit.pack(pieces, capacity=256).cache()
    whole = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in sequences(packed).collect()}
    assert max(map(len, whole.values())) <= 256
    expected = {}
    for i, t in rows:
        expected.setdefault(i, []).append(tokenizer.encode(t or "", add_special_tokens=False).ids + [0])
    found = {}
    for r in packed.collect():
        ids = whole[r.sequence_id][r.offset:r.offset + r.length].tolist()
        assert ids in [x[r.start:r.start + r.length] for x in expected[r.doc_id]]
        assert r.length == 256 or r.start == 0 and r.length == (r.doc_tokens - 1) % 256 + 1
        found[r.doc_id] = found.get(r.doc_id, 0) + r.length
    assert found == {i: sum(map(len, x)) for i, x in expected.items()}

    listed = best_fit.packed_documents(table).where("doc_id = 70").orderBy("piece").collect()
    ids = np.array(expected[70][0], "<u4")
    assert [r.piece for r in listed] == list(range(len(listed)))
    assert [r.ids_crc32 for r in listed] == [crc32(ids[r.start:r.start + r.length].tobytes()) for r in listed]
    assert best_fit.packed_documents(table.limit(0)).count() == 0


def test_evolution_saves_sequences():
    chance = random.Random(6)
    histogram = dict(Counter(chance.randrange(30, 700) for _ in range(4000)))
    start = [best_fit.first_solution(histogram, 1000, chance) for _ in range(best_fit.POPULATION)]
    end = best_fit.evolve(start, histogram, 1000, chance)[0]
    placed = Counter()
    for pattern, count in end.items():
        assert best_fit.room(pattern, 1000) >= 0
        for length, each in pattern:
            placed[length] += each * count
    least = -(-sum(length * count for length, count in histogram.items()) // 1000)
    fewest = min(best_fit.cost(solution, 1000)[0] for solution in start)
    assert placed == histogram and best_fit.cost(end, 1000)[0] <= least + (fewest - least) // 2 < fewest
