"""Benchmark questions in documents: copies, new values, and texts that only look alike."""

from pyspark.sql import functions as F

from keyedflow.llm.contamination import find_leaks, template, words

# Questions and documents made up for these tests.
QUESTION = ("A train leaves the old harbour with Maria at 60 km per hour and meets Maria again "
            "after 3 hours on the bridge. How far is the bridge from the harbour?")
CHANGED = QUESTION.replace("Maria", "Pedro").replace("60", "75").replace("3 hours", "4 hours")
MIXED_UP = QUESTION.replace("with Maria", "with Pedro")
OTHER = "Every morning the baker opens the shop and counts the loaves that are left from the day before."


def test_template_words_match_words(spark):
    rows = [(t,) for t in (None, "", " \n", "... | --", " A 5kg bag, 12 km (off) Oslo!", "say John Smith 3.5", CHANGED)]
    df = spark.createDataFrame(rows, "text string").select(words("text").alias("w"), template("text").alias("t"))
    got = df.collect()
    assert all(len(r.w) == len(r.t) for r in got)
    assert got[4].t == ["a", "0", "bag", "0", "1", "off", "2"]
    assert got[5].t == ["say", "2", "2", "0"]


def test_leaks(spark):
    texts = [None, "", OTHER, f"{OTHER} {QUESTION} {OTHER}", f"{OTHER}\n{CHANGED}", MIXED_UP,
             QUESTION.upper().lower(), QUESTION[:60], f"{QUESTION} {CHANGED}"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, item_id int")
    docs = docs.unionAll(docs.where("doc_id = 3"))
    bench = spark.createDataFrame([(7, QUESTION), (8, None), (9, "too short"), (7, QUESTION)],
                                  "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.changed_slots for r in find_leaks(docs, bench).collect()}
    assert got[3, 7] == 0 and got[4, 7] == 3 and got[8, 7] == 0
    assert {d for d, _ in got} >= {3, 4} and not {d for d, _ in got} & {0, 1, 2, 5, 7}
    assert find_leaks(docs.limit(0), bench).count() == 0
    assert find_leaks(docs, bench.limit(0)).count() == 0


def test_each_occurrence_counts_alone(spark):
    # Made up: a list of numbers repeats its own template; the last text has words inserted.
    numbers = "Sort the following list of numbers: 5 3 8 1 9 2 7 4 6 12 11 10 and name the third one."
    longer = CHANGED.replace("and meets", "and then quite unexpectedly meets")
    docs = spark.createDataFrame([(0, f"{CHANGED} {OTHER} {QUESTION}"), (1, f"{OTHER} {numbers}"),
                                  (2, f"{longer} {QUESTION.replace('60', '90')}"), (3, longer)],
                                 "doc_id long, text string")
    bench = spark.createDataFrame([(7, QUESTION), (8, numbers)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.coverage, r.changed_slots) for r in find_leaks(docs, bench).collect()}
    assert got == {(0, 7): (1.0, 0), (1, 8): (1.0, 0), (2, 7): (1.0, 1), (3, 7): (1.0, 3)}


def test_runs_are_found_at_every_place(spark):
    # Made up: a question of 8 words, one of 17 with its middle word changed, one of 5, and numbers alone.
    short, tiny, numbers = "what is left when nobody counts the loaves", "who counts 12 warm loaves", "4 8 15 16 23"
    middle = "why does the old baker open the shop before anybody in town wants to buy some bread"
    changed = middle.replace("before", "after")
    docs = spark.createDataFrame(
        [(10 * n + i, f"{'so ' * n}{t} then") for n in range(4) for i, t in enumerate(
            (short, changed, tiny.replace("12", "30"), numbers, "1 2 3 4 5", "who counts 12 cold loaves"))],
        "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate((short, middle, tiny, numbers))), "item_id int, text string")
    got = {(r.doc_id, r.item_id): r.changed_slots for r in find_leaks(docs, bench).collect()}
    assert got == {(10 * n + i, i): int(i == 2) for n in range(4) for i in range(4)}


def test_names_that_begin_sentences_and_units_anywhere(spark):
    # Made up: short sentences that begin with a name, and a unit without a number before it.
    apples = "Maria has 3 apples. Maria gives 2 apples to Tom. How many apples are left?"
    road = "if the road over the hill is closed how many km must the postman walk"
    docs = spark.createDataFrame(
        [(0, apples.replace("Maria", "Pedro").replace("Tom", "Ann")), (1, road.replace("km", "miles")),
         (2, f"He asked: {apples.lower()}"), (3, road.capitalize()), (4, OTHER)], "doc_id long, text string")
    bench = spark.createDataFrame([(0, apples), (1, road)], "item_id int, text string")
    got = {(r.doc_id, r.item_id): (r.coverage, r.changed_slots) for r in find_leaks(docs, bench).collect()}
    assert got == {(0, 0): (1.0, 2), (1, 1): (1.0, 1), (2, 0): (1.0, 0), (3, 1): (1.0, 0)}
    short = spark.createDataFrame([(0, "Maria sold 3 hats."), (1, "how many km remain")], "item_id int, text string")
    texts = spark.createDataFrame([(0, "Pedro sold 5 hats."), (1, "Say how many miles remain")], "doc_id int, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(texts, short).collect()} == {(0, 0), (1, 1)}


def test_words_inserted_in_many_places(spark):
    # Made up: an item of 180 different words with a word more after every 9 or 12 of them, and one of its halves alone.
    item = [f"w{'abcdefghij'[i % 10]}{'klmnopqrstuvwxyz'[i // 10 % 16]}{'qrs'[i // 160]}" for i in range(180)]
    texts = [" ".join(w + (" so" if i % n == n - 1 else "") for i, w in enumerate(item)) for n in (9, 12)]
    texts += [" ".join(item[:90]), " ".join([*item[:90], *["so"] * 400, *item[90:]])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id int, text string")
    assert {r.doc_id: r.coverage for r in find_leaks(docs, bench).collect()} == {0: 1.0, 1: 1.0}
