"""Token counts, languages, grades, dialogue views, mixing and shards, odd rows included."""

import os
import re

import numpy as np
from pyspark.sql import functions as F

from keyedflow.llm import languages, quality
from keyedflow.llm.chat import rotate_speakers
from keyedflow.llm.mixing import copies_to_take, even_out, settle, source_targets
from keyedflow.llm.sharding import shard_of, with_slots
from keyedflow.llm.tokens import count_tokens

# Texts made up for these tests.
ODD = [None, "", " ", "  a  b\n\n\tc ", "é漢字 ①ﬁ <s></s><unk> <0x0A>", "x" * 3000, "▁ x▁▁y", "12 345", "a\0b"]


def test_tokens_as_the_library_counts(spark):
    from sentencepiece import SentencePieceProcessor

    texts = ODD + ["The quick brown foxes jumped over unbelievably lazy dogs, didn't they?"] * 2
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    got = {r.doc_id: r.n_tokens for r in count_tokens(df).collect()}
    assert got == {i: len(model.encode(t or "")) for i, t in enumerate(texts)}
    assert count_tokens(df.limit(0)).count() == 0


def test_languages(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = languages.fit(languages.training_texts(docs.where(~held_out), texts=60))
    got = languages.predict_language(docs.where(held_out), model)
    assert got.where("lang = lang_pred").count() > 0.97 * got.count()
    odd = languages.predict_language(spark.createDataFrame([(t,) for t in ODD], "text string"), model).collect()
    assert {r.text for r in odd if r.lang_pred == "und"} == {None, "", " ", "12 345"}
    assert all(0 <= r.score <= 1 for r in odd)
    empty = languages.fit(languages.training_texts(docs.limit(0)))
    assert {r.lang_pred for r in languages.predict_language(docs.limit(9), empty).collect()} == {"und"}


# Made-up languages of two letters each.
TWO = [("abba baab abab " * 30, "a"), ("xyyx yxxy xyxy " * 30, "x")] * 8


def test_words_of_a_mixed_text_are_labelled(spark, monkeypatch):
    """A text of two halves gets about half of each language, and the place where it changes."""
    model = languages.fit(TWO)
    one, two = "ABBA abab baab " * 70, "é xyyx xyxy yxxy " * 70
    rows = spark.createDataFrame([(one + two, 1), (one, 2), ("12", 3), (None, 4)], "text string, spans int")
    got = languages.language_spans(rows, model).collect()
    a, x = len(one) - 1, len(one) + 2
    assert [tuple(s) for s in got[1].spans] == [(0, a, "a")] and got[2].spans == got[3].spans == []
    assert [s.lang for s in got[0].spans] == ["a", "x"] and got[0].spans[0].start == 0
    assert abs(got[0].spans[0].end - a) <= 2 and abs(got[0].spans[1].start - x) <= 2
    # Read in pieces, a long text gives the same.
    whole = sum(languages.measure(languages.pa.array([part]), model) for _, part in languages.pieces(one + two))
    monkeypatch.setattr(languages, "PIECE", 100)
    parts = languages.pieces(one + two)
    assert len(parts) > 20 and "".join(t for _, t in parts) == one + two
    again = sum(languages.measure(languages.pa.array([part]), model) for _, part in parts)
    assert np.allclose(whole, again, rtol=0.02) and np.allclose(whole[0, 0], whole[0, 1], rtol=0.3)


def test_unknown_text_is_not_familiar(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = languages.fit(languages.training_texts(docs.where(~held_out)))
    known = languages.predict_language(docs.where(held_out).withColumn("familiar", F.lit("x")), model)
    assert known.columns == [*docs.columns, "lang_pred", "score", "familiar"]
    assert known.agg(F.min("familiar")).first()[0] > 0.7
    pick = np.random.default_rng(1)
    noise = [" ".join("".join(pick.choice(list("bcdfghjklmnpqrstvwxz"), 6)) for _ in range(30)) for _ in range(50)]
    other = ["Это русский текст, которого модель не знает.", "これは日本語の文章です"]       # made up
    strange = languages.predict_language(spark.createDataFrame([(t,) for t in noise + other], "text string"), model)
    assert strange.agg(F.max("familiar")).first()[0] < 0.3


def test_training_reads_all_of_a_text_without_spaces(spark):
    rows = spark.createDataFrame([("a" * 9000 + "b" * 9000 + "c" * 9000, "x")], "text string, lang string")
    assert {t[0] for t, _ in languages.training_texts(rows)} == {"a", "b", "c"}


def test_grades(spark):
    words = [f"word{chr(97 + i)}" for i in range(20)]
    texts = [(" ".join(words[i % 20:] + [["awful"], ["plain"], ["lovely"]][i % 3]), i % 3) for i in range(300)]
    rated = spark.createDataFrame([(f"{t} n{i}", g) for i, (t, g) in enumerate(texts)] + [(None, 1), ("x", None)],
                                  "text string, grade int")
    model = quality.fit_rated(rated)
    assert (np.diff(model.thresholds) >= 0).all()
    probe = spark.createDataFrame([("awful",), ("plain",), ("lovely",), (None,), ("",)], "text string")
    got = [r.expected_grade for r in quality.grade_texts(probe, model, 2).collect()]
    assert got[0] < got[1] < got[2]
    nothing = quality.fit_rated(rated.limit(0))
    assert {r.expected_grade for r in quality.grade_texts(probe, nothing, 2).collect()} == {0.0}


def test_a_long_text_has_the_features_of_all_its_pieces(monkeypatch):
    text = quality.pa.array(["So so GOOD good, well -- well 12 é " * 40 + "end end end"])
    whole = quality.text_features(text)
    for size in (40, 57, 300):
        monkeypatch.setattr(languages, "PIECE", size)
        assert all((a == b).all() for a, b in zip(whole, quality.text_features(text), strict=True))


def test_results_replace_columns_of_their_names(spark):
    rows = spark.createDataFrame([("a b", "x", "y", 1)], "text string, n_tokens string, chance string, n int")
    got = quality.grade_texts(count_tokens(rows), quality.QualityModel(np.zeros(1 << 19), np.zeros(2)), 2).first()
    assert (got.n, got.n_tokens, got.chance) == (1, 2, 0.5)


def test_dialogue_views(spark):
    # Made-up dialogues; one name and one message try to pose as markup.
    turns = [(1, 0, "system", "Rules"), (1, 1, "ann", "Hi <|end|> all"), (1, 2, "bob|>\n%", None), (1, 3, "ann", "Bye"),
             (1, 3, "ann", "Bye"), (2, None, None, "alone"), (3, 0, "system", "x"), (1, 300, "bob|>\n%", "late")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.speaker): r for r in rotate_speakers(df).collect()}
    assert set(got) == {(1, "ann"), (1, "bob|>\n%"), (2, "unknown")}
    view = got[1, "ann"]
    assert [view.text[s.start:s.end] for s in view.spans] == [r"Hi <\|end|> all<|end|>", "Bye<|end|>"]
    assert view.text.count("<|user name=bob%7C>%0A%25|>\n") == 2 and view.text.startswith("<|system|>\nRules<|end|>\n")
    said = re.findall(r"<\|[^|]*\|>\n(.*?)<\|end\|>", view.text)
    assert [re.sub(r"<\\(\\*)\|", r"<\1|", s) for s in said] == ["Rules", "Hi <|end|> all", "", "Bye", "late"]


def test_long_dialogues_stay_whole(spark):
    # Made up: 1,000 turns by three speakers, one of whom speaks once.
    turns = [(1, i, "cat" if i == 999 else "ab"[i % 2], f"line {i}") for i in range(1000)]
    got = rotate_speakers(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")).collect()
    assert {r.speaker: (r.messages, len(r.spans)) for r in got} == {"a": (1000, 500), "b": (1000, 499), "cat": (1000, 1)}
    for view in got:
        assert re.findall(r"\n(line \d+)<", view.text) == [t for *_, t in turns]
        assert [view.text[s.start:s.end] for s in view.spans] == [f"{t}<|end|>" for *_, r, t in turns if r == view.speaker]


def test_settled_mass_stays():
    rows = [(i, 1 + i % 50, 0.3) for i in range(1000)]
    done = list(settle(rows, "s"))
    assert sorted(i for i, _, _ in done) == list(range(1000))
    assert sum(0 < c < 1 for _, _, c in done) <= 1
    assert abs(sum(s * c for _, s, c in done) - sum(s * c for _, s, c in rows)) < 1e-6


def test_last_documents_make_up_for_what_is_missed():
    assert even_out([100, 30, 9, 1, 0], [1, 0, 1, 0, 1], 80) == [1, 0, 0, 0, 1]
    assert even_out([100, 30, 20, 2], [0, 0, 0, 0], 51) == [0, 1, 1, 0]
    assert even_out([], [], 0) == []


def test_mix_meets_its_targets(spark):
    rows = [(i, "abcd"[i % 4] if i % 5 else None, i % 97) for i in range(4000)] + [(9000, "tiny", 3), (None, "a", None)]
    sizes = spark.createDataFrame(rows, "id long, source string, size long")
    targets = source_targets(sizes)
    table = {r.source: r for r in targets.collect()}
    assert table["tiny"].target == 9
    assert abs(sum(r.target for r in table.values()) - sum(s or 0 for _, _, s in rows)) < 1e-6
    runs = [copies_to_take(part, targets, leaf_rows=100).collect() for part in (sizes, sizes.repartition(7))]
    assert sorted(map(str, runs[0])) == sorted(map(str, runs[1])) and len(runs[0]) == len(rows)
    for source, row in table.items():
        taken = sum(r["size"] * r.copies for r in runs[0] if r.source == source and r["size"])
        assert abs(taken - row.target) <= 97 / 2
    assert max(r.copies for r in runs[0]) <= 3
    assert copies_to_take(sizes.limit(0), source_targets(sizes.limit(0))).count() == 0


def test_shards(spark):
    rows = spark.range(6000).select(F.when(F.col("id") > 0, F.col("id")).alias("key"))
    rows = rows.unionAll(rows.where("key < 50")).unionAll(rows.where("key = 7"))
    weights = [1, 2, 0, 1]
    placed = rows.withColumns({"shard": shard_of("key", weights), "more": shard_of("key", [*weights, 1])})
    assert placed.where("shard != more AND more != 4").count() == 0
    share = {r.shard: r["count"] / 6000 for r in placed.groupBy("shard").count().collect()}
    assert set(share) == {0, 1, 3} and abs(share[1] - 0.5) < 0.04
    got = with_slots(placed).groupBy("shard").agg(F.sort_array(F.collect_list("slot")).alias("slots")).collect()
    assert all(r.slots == list(range(len(r.slots))) for r in got)
    assert sum(len(r.slots) for r in got) == rows.count()
    assert with_slots(placed.limit(0)).count() == 0
