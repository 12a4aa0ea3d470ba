"""Benchmark items in documents: copies, changed values, and clean texts."""

from starcube.llm.contamination import find_benchmark_items

# Made-up questions and documents.
ITEM = ("A train leaves for Boston with 40 people and 12 bags. After 3 hours, half of the people leave and "
        "40 others enter near Boston. How many people does the train hold now?")
CHANGED = ITEM.replace("40", "77").replace("Boston", "Denver").replace("hours", "minutes")


def test_copies_and_changed_values(spark):
    inconsistent = ITEM.replace("40 people", "41 people").replace("12", "5").replace("to Boston", "for Miami")
    texts = {1: f"Intro words here. {ITEM} More.", 2: CHANGED.upper().replace(" ", "!! "), 3: f"And so on\n{CHANGED}",
             4: ITEM[:80], 5: None, 6: "", 7: "1 2 3 4 5 6 7 8 9", 8: "the people of a train " * 20_000 + ITEM,
             9: ITEM.lower()}
    docs = spark.createDataFrame([(d, t, "x") for d, t in [*texts.items(), (1, texts[1]), (None, ITEM), (10, inconsistent)]],
                                 "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(70, ITEM), (71, "too short"), (72, None), (None, ITEM), (73, "1 2 3 4 5 6 7")],
                                  "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in find_benchmark_items(docs, items).collect()}
    assert set(got) == {(d, 70) for d in (1, 2, 3, 8, 9)}
    assert got[1, 70].share == 1 and not got[1, 70].changed and got[3, 70].changed
    assert find_benchmark_items(docs, items.limit(0)).count() == find_benchmark_items(docs.limit(0), items).count() == 0


def test_names_anywhere_and_short_items(spark):
    james = "James has some red apples in a bag. James gives half of them to a friend. James eats two more. How many are left?"
    items = spark.createDataFrame([(1, "What is the capital of France?"), (2, james), (3, "Who wrote Hamlet?")], "item_id long, text string")
    texts = ["He asked them What is the capital of France? Nobody knew.", james.replace("James", "Maria"), "so WHO wrote hamlet, then",
             "Who wrote that Hamlet?", james.replace("James", "Maria", 1)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.item_id, r.changed) for r in find_benchmark_items(docs, items).collect()}
    assert got == {(0, 1, False), (1, 2, True), (2, 3, False), (4, 2, True)}
