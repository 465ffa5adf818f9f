"""Text operators against brute force, exact round trips and held-out rows, on small and odd tables."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from linecast.llm import (
    language_id, language_model, minhash, mixing, personal_data, pieces, quality, tagger, token_files,
)
from linecast.llm.words import text_blocks
from linecast.session import fresh_output_dir
from linecast.sources.tables import read_table

SCHEMA = "doc_id long, text string, lang string, source string, kept boolean, size long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _words(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: NULLs, empty and very long texts, repeated rows, copies, near copies, and columns whose names clash."""
    rng = np.random.default_rng(1)
    vocabulary = ["".join(rng.choice(list("abcdeinorst"), rng.integers(2, 8))) for _ in range(400)]
    texts = [" ".join(rng.choice(vocabulary, rng.integers(1, 120))) for _ in range(60)]
    for i in range(0, 30, 3):
        words = texts[i].split() + ["end"] * 20
        texts += [" ".join(words), " ".join([*words, "More"]), " ".join(words[1:])]
    texts += [None, "", "  \n\t ", "One", "one", "ünï   日本 😀 x@y.example", "long " + " ".join(rng.choice(vocabulary, 60_000))]
    rows = [(i, t, "en" if i % 2 else "de", None if i % 7 == 0 else f"s{i % 5}", True, 3) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], rows[5], (None, "no id here", None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("width, percent", [(5, 80), (4, 80), (5, 60)])
def test_near_duplicates_equal_all_pairs(docs, width, percent):
    rows = {r.doc_id: r.text for r in docs.collect() if r.doc_id is not None}
    sets = {}
    for i, text in rows.items():
        words = _words(text)
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    root = {i: i for i in sets}
    for _ in range(3):
        for a, b in combinations(sorted(sets), 2):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    got = minhash.near_duplicates(docs, width, percent / 100)
    assert got.count() == docs.count()
    for r in got.where("doc_id is not null").collect():
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), root[r.doc_id], root[r.doc_id] == r.doc_id)
    kept = minhash.keep_first_of_groups(docs, got)
    assert kept.columns == docs.columns
    assert kept.where("doc_id is not null").count() == len(set(root.values()))


def test_contained_texts_are_found_at_low_similarity(spark):
    words = [f"w{i}" for i in range(4_000)]
    rows = [(2 * i + half, " ".join(words[200 * i:200 * i + (200 if half else 124)])) for i in range(20) for half in (0, 1)]
    groups = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), similarity=0.6)
    assert groups.where("kept").count() == 20


def test_mix_comes_near_its_targets(docs):
    got = mixing.mix_sources(docs)
    assert got.count() == docs.count()
    rows = got.join(docs.select("doc_id", "source").distinct(), "doc_id").collect()
    taken, target = Counter(), {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 0.05 * target[s] + 3 for s in target)
    assert sorted(map(str, got.collect())) == sorted(map(str, mixing.mix_sources(docs).collect()))
    assert mixing.apply_mix(docs, got).columns == docs.columns


def test_shards_of_a_mix_keep_the_proportions(spark):
    # Made-up sources of one-word texts, which lie in one block each.
    rows = [(i, "w", s) for i, s in enumerate(["a"] * 9_000 + ["b"] * 7_000 + ["c"] * 20)]
    mix = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    words = Counter((r.source, s) for r in mix for s in r.shards)
    for source in ("a", "b"):
        target = next(r.target for r in mix if r.source == source) / mixing.SHARDS
        assert all(abs(words[source, s] - target) < 0.05 * target + 50 for s in range(mixing.SHARDS))
    assert all(len(r.shards) == 1 for r in mix if r.source == "c") and sum(r.taken for r in mix if r.source == "c") == 60


def test_a_source_with_little_weight_gets_its_few_words(spark):
    docs = spark.createDataFrame([(i, "w " * 20, "ab"[i % 2]) for i in range(2_000)], "doc_id long, text string, source string")

    def weights(sources):
        return sources.withColumn("weight", F.when(F.col("source") == "a", 1.0).otherwise(2_000.0))

    rows = mixing.mix_sources(docs, weights).collect()
    target = next(r.target for r in rows if r.source == "a")
    assert 0 < target < 40 and abs(sum(r.taken for r in rows if r.source == "a") - target) <= 1


def test_whole_documents_of_a_mix_keep_the_targets(spark):
    # Made-up sources whose texts are longer than the blocks; from the first a third is taken.
    rng = np.random.default_rng(3)
    rows = [(i, "w " * int(rng.integers(500, 3_000)), s) for i, s in enumerate(["a"] * 120 + ["b"] * 60 + ["c"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs).checkpoint()
    target = {r.source: r.target for r in mix.select("source", "target").distinct().collect()}
    words = Counter()
    for r in mixing.apply_mix(docs, mix).collect():
        words[r.source] += len(r.text) // 2
    assert target["a"] < 0.5 * sum(len(t) // 2 for _, t, s in rows if s == "a")
    assert all(abs(words[s] - target[s]) <= 3_000 for s in target)


def test_pieces_equal_the_library_and_decode(docs):
    model = pieces.default_model()
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = pieces.decode_texts(pieces.encode_texts(docs, model), model).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r.piece_ids == library.encode(r.text or "") and r.decoded == (r.text or "")


def test_token_files_hold_the_ids(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = docs.unionByName(docs.limit(1).withColumns({"doc_id": F.lit(900), "text": F.lit("a <|endoftext|> b  <|endoftext|>\n c<|endoftext|>")}))
    folder = fresh_output_dir(spark, "tokens")
    manifest = token_files.write_token_files(docs, path, folder, docs_per_file=20)
    assert manifest.count() > 2
    rows = sorted(token_files.read_token_files(manifest, folder).collect(), key=lambda r: r.start)
    source = sorted(docs.collect(), key=lambda r: -1 if r.doc_id is None else r.doc_id)
    start = 0
    for got, want in zip(rows, source, strict=True):
        ids = np.array([*tokenizer.encode(want.text or "", add_special_tokens=False).ids, 0], "<u4")
        assert tuple(got) == (want.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    first = manifest.orderBy("place").first()
    assert token_files.TokenFile(folder, first.file).ids(0)[-1] == 0


def test_language_model_counts_and_beats_single_words(spark, docs, mid_root):
    train = F.col("doc_id") % 3 != 0
    rows = [r for r in docs.collect()]
    counts = Counter(t for r in rows if r.doc_id is not None and r.doc_id % 3 for t in [*_words(r.text), None])
    total, scale = sum(counts.values()), np.log10(sum(counts.values()) + len(counts) + 1)
    want = sorted((len(_words(r.text)) + 1, sum(counts[t] > 0 for t in [*_words(r.text), None]),
                   round(sum(np.log10(counts[t] + 1) - scale for t in [*_words(r.text), None]), 3)) for r in rows)
    got = language_model.score_texts(docs, train).collect()
    assert {r.train_tokens for r in got} == {total}
    np.testing.assert_allclose(sorted((r.n_tokens, r.n_known, r.base_score) for r in got), want, atol=2e-3)
    held = language_model.score_documents_query(spark, mid_root).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > held[1]


def test_model_probabilities_add_up():
    share = np.arange(1.0, 97.0)
    left, right, truth = np.array([0, 0, 0, 0, 0, 0]), np.array([0, 0, 0, 7, 7, 93]), np.array([5, 5, 5, 28, 28, 72])
    model = language_model.LogBilinear.start(share).train(left, right, truth, share, steps=5)
    two, one, nxt = (a.ravel() for a in np.meshgrid(np.arange(97), np.arange(97), np.arange(96), indexing="ij"))
    np.testing.assert_allclose((10 ** model.log_scores(two, one, nxt)).reshape(-1, 96).sum(1), 1)


def test_classes_and_training_grow_with_the_corpus(spark):
    counts = spark.createDataFrame([(i, 97, 1_000 - i) for i in range(500)], "word long, ending int, n long")
    small, large = (language_model.Vocabulary.build(counts, n) for n in (1_000, 64_000_000))
    assert len(set(small.word_class)) == 49 and len(set(large.word_class)) == 401
    share = np.ones(3)
    truth = np.zeros(100, np.int64)
    truth[57] = 2  # every token is seen, also when there are more than the steps asked for would take
    start = language_model.LogBilinear.start(share)
    learnt = start.train(np.where(truth == 2, 1, 0), truth * 0, truth, share, steps=1, batch=10)
    assert np.abs(learnt.inputs[0, 1] - start.inputs[0, 1]).max() > 1e-4


def test_frequent_ngrams_rank_by_their_true_count():
    text = "e" * 1_200_000 + " " + "a" * 1_100_000
    block = next(text_blocks(pa.array([text])))
    assert language_id.ranked_ngrams(block, 2)[1].tolist() == [ord("e"), ord("e") * 257]


def test_languages_of_held_out_texts(spark, docs, mid_root):
    got = language_id.identify_documents_query(spark, mid_root).join(read_table(spark, mid_root, "documents"), "doc_id")
    right = got.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    found = language_id.identify_languages(docs, language_id.learn_profiles(docs)).collect()
    assert len(found) == docs.count() and all(0 <= r.score <= 1 for r in found)
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in texts[r.doc_id] or "")) for r in found)


def test_quality_of_held_out_texts(spark, docs, mid_root):
    rows = quality.score_documents_query(spark, mid_root).where("held_out").join(read_table(spark, mid_root, "labels"), "doc_id").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([a > b for a in good for b in bad]) > 0.9
    assert np.mean([r.predicted for r in rows if r.quality == 1]) > 0.95
    assert {r.quality_score for r in quality.score_quality(docs, None).collect()} == {0.5}


def test_personal_data_in_made_up_texts(spark):
    # Invented addresses and numbers in strict and other forms.
    texts = ["mail jo.doe@mail.example.org now", "ip 10.0.0.1 and 999.1.1.1", "card 4111 1111 1111 1111", "+1 (243) 555-5526",
             "a@b.c@d.e 1.2.3.4.5.6.7.8", "nothing at all", None, "", "call 555-123-4567 today"]
    found = personal_data.find_personal_data(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        tagger.Tagger().fit(*tagger.labelled_windows(["some", "words", "here."]))).orderBy("doc_id").collect()
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in found] == [
        (1, 0, 0, 0), (0, 1, 0, 0), (0, 0, 1, 0), (0, 0, 0, 1), (1, 2, 0, 0), *[(0, 0, 0, 0)] * 4]
    assert found[0].spans == "email:5:28" and found[0].base_sha256 == hashlib.sha256(b"email:5:28").hexdigest()
    assert found[5].spans == found[6].spans == ""
    assert found[8].spans == "phone:5:17"


def test_redaction_leaves_other_text_and_columns_alone(spark):
    # Invented addresses; columns named like the operator's own.
    rows = [("a jo.doe@mail.example.org b 10.0.0.1", "x", 1), ("no data", None, None), (None, "y", 2), ("", "z", 3),
            ("10.0.0.1 " * 20_000, "long", 4)]
    docs = spark.createDataFrame(rows, "text string, spans string, doc_id long")
    got = personal_data.redact_personal_data(docs, tagger.Tagger().fit(*tagger.labelled_windows(["some", "words", "here."])))
    want = [("a [email] b [ip]", "x", 1), *rows[1:4], ("[ip] " * 20_000, "long", 4)]
    assert [tuple(r) for r in got.collect()] == want


def test_tagger_learns_labelled_spans():
    model = tagger.Tagger().fit(*tagger.labelled_windows(["some", "words", "here."]))
    windows, tags = tagger.labelled_windows(["other", "text,"], 500, seed=9)
    assert (model.decode(windows) == tags).mean() > 0.93


def test_empty_tables_give_empty_results(spark, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = fresh_output_dir(spark, "no-tokens")
    results = [minhash.near_duplicates(empty), mixing.mix_sources(empty), pieces.encode_texts(empty, pieces.default_model()),
               token_files.read_token_files(token_files.write_token_files(empty, path, folder), folder),
               language_model.score_texts(empty, F.lit(True)),
               language_id.identify_languages(empty, language_id.learn_profiles(empty)),
               quality.score_quality(empty, quality.learn_quality(empty, spark.createDataFrame([], "doc_id long, quality int"))),
               personal_data.find_personal_data(empty, tagger.Tagger())]
    assert [r.count() for r in results] == [0] * len(results)


def test_pipeline_stages_keep_the_columns(spark, odd_root):
    result = corpus_pipeline.run(spark, odd_root)
    source = read_table(spark, odd_root, "documents")
    assert result.columns == [*source.columns, "piece_ids"]
    assert 0 < result.count() <= 3 * source.count()
    copies = defaultdict(int)
    for r in result.select("doc_id").collect():
        copies[r.doc_id] += 1
    assert max(copies.values()) <= 3
