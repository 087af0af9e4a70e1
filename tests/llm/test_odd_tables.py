"""All corpus operators on empty tables, on columns with clashing names, and on letters that tokenizers treat oddly."""

import unicodedata

import pytest

import corpus_pipeline
from kerbside.llm import (best_fit, centroids, exact_dedup, language, main_text, mixing, near_dedup, neighbours, packing, prefix_trie, quality,
                          token_counts, toxicity)
from kerbside.llm.wordpieces import MARKS, piece_counts, piece_table, tokenizer_path

CLASHING = ["_id", "_row", "_copies", "_copy", "_first", "_unique", "_given", "_span", "_mix", "given", "row", "unique", "original", "copies", "key", "node", "label"]
WORDS = "one two three four five six seven eight nine ten"


def tables(spark, rows):
    """``documents``, ``labels``, ``embeddings``, ``pages`` and ``conversations`` with made-up rows and columns of many names."""
    def made(columns, values):
        schema = ", ".join([columns, *[f"{name} string" for name in CLASHING]])
        return spark.createDataFrame([(*row, *["x"] * len(CLASHING)) for row in values if rows], schema)

    texts = [(1, f"{WORDS} alpha", "en", "a", 1), (1, f"{WORDS} alpha", "en", "a", 1), (None, f"{WORDS} beta gamma delta", "de", None, 1), (3, None, None, "b", 0)]
    return {
        "documents": made("doc_id long, text string, lang string, source string, n_chars int", texts),
        "labels": made("doc_id long, quality int, toxic int", [(1, 1, 0), (3, 0, 1)]),
        "embeddings": made("vec_id long, embedding array<float>", [(100, [1.0] * 64), (100, [1.0] * 64), (2, [0.5] * 64), (3, None)]),
        "pages": made("page_id long, url string, html string", [(1, "http://a.example/", "<p>Story</p>"), (None, None, None)]),
        "conversations": made("conv_id long, turn int, role string, text string", [(1, 1, "user", "hi"), (None, None, None, None)]),
    }


@pytest.mark.parametrize("rows", [False, True])
def test_every_operator_takes_empty_tables_and_any_column_names(spark, rows, tmp_path):
    t = tables(spark, rows)
    docs, labels = t["documents"], t["labels"]
    results = {
        "pack": packing.packed_documents(docs), "whole": best_fit.packed_documents(docs), "tokens": token_counts.token_counts(docs),
        "near vectors": neighbours.nearest_neighbours(t["embeddings"], t["embeddings"]), "clusters": centroids.clustered(t["embeddings"]),
        "quality": quality.score(docs, quality.train(docs, labels)), "exact": exact_dedup.duplicate_groups(docs), "mix": mixing.mixed_words(docs),
        "language": language.identify(docs, language.language_profiles(docs)), "toxic": toxicity.rate(docs, toxicity.train(docs, labels)),
        "near": near_dedup.near_duplicate_groups(docs), "pages": main_text.main_texts(t["pages"]), "trie": prefix_trie.prefix_trie(t["conversations"]),
    }
    counts = {name: result.count() for name, result in results.items()}
    if not rows:
        assert set(counts.values()) == {0}
    else:
        per_document = ("pack", "whole", "tokens", "quality", "exact", "mix", "language", "toxic", "near")
        assert {name: counts[name] for name in per_document} == dict.fromkeys(per_document, 4)
        assert (counts["clusters"], counts["pages"], counts["trie"]) == (3, 2, 2)
    for name, table in t.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    staged = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        staged = stage(spark, staged, str(tmp_path))
        assert staged.columns == docs.columns, name
        assert {value for row in staged.collect() for value in row[5:]} <= {"x"}, name
    # one of the two equal rows goes; the rest of the mix repeats documents
    assert (corpus_pipeline.run(spark, str(tmp_path)).count() > 0) == rows


def test_every_letter_before_a_mark_has_the_tokenizers_ids():
    pieces, counts = piece_table(tokenizer_path(None)), piece_counts(tokenizer_path(None))
    letters = [chr(at) for at in range(0x30000) if unicodedata.category(chr(at))[0] in "LM"]
    for mark in MARKS.decode():
        words = [f"{letter}{mark}" for letter in (letters if mark == "." else letters[:2000])]
        for word, encoded in zip(words, pieces.tokenizer.encode_batch(words, add_special_tokens=False)):
            found = pieces.ids_of(word.encode())
            assert len(found) // 4 == len(encoded.ids) == counts[word.encode()] and found == pieces.encode(word), repr(word)
