"""Repeated units, near duplicates and benchmark leaks on small invented rows."""

import random
from collections import Counter

from quarry.llm import jobs
from quarry.llm.decontaminate import drop_leaked, find_leaks
from quarry.llm.near_duplicates import drop_near_duplicates, duplicate_classes
from quarry.llm.unit_dedup import drop_repeated_units

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "se", "to", "vu") for b in ("ban", "dor", "fel", "gim", "hun", "jat")]


def test_repeated_units_leave_once_with_original_offsets(spark):
    line = "This line of five words repeats."
    texts = {1: f"First text here.\n{line}", 2: f"{line} No. THIS line  of five words repeats. Something else entirely stays here.", 3: None, 4: "", 5: "No. No. No."}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, removed string")
    found = {r.doc_id: r for r in drop_repeated_units(docs).collect()}
    assert found[1].text == texts[1] and not found[1].removed
    assert found[2].text == " Something else entirely stays here."
    assert [texts[2][s.start:s.end] for s in found[2].removed] == [f"{line} No. THIS line  of five words repeats."]
    assert (found[3].text, found[4].text, found[5].text) == (None, "", "No. No. No.")
    assert drop_repeated_units(docs.limit(0)).count() == 0


def test_short_lines_and_unspaced_scripts_repeat(spark):
    chinese = "本网站使用的所有图片均受版权保护。"
    texts = [f"One text.\nAll rights reserved.\n甲乙丙丁。{chinese}", f"Another text.\nAll  rights reserved.\n戊己庚辛。{chinese}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in drop_repeated_units(docs).collect()}
    assert found == {0: texts[0], 1: "Another text.\n\n戊己庚辛。"}


def test_short_sentences_go_only_if_a_copy_stays(spark):
    a, b = "The first long sentence is here.", " The second long sentence is here."
    texts = [f"{a}{b}", f"{a} Only me.{b}", f"{a} Twice.{b} End of one.", f"{a} Twice.{b} End of two."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in drop_repeated_units(docs).collect()}
    assert found == {0: texts[0], 1: " Only me.", 2: " Twice. End of one.", 3: " End of two."}


def test_texts_that_share_an_id_are_cut_apart(spark):
    line, clean = "This line is in several texts.", "Nothing of this text is anywhere else, so all of it stays."
    rows = [(0, line), (7, f"{line}\nOne."), (7, clean), (None, f"{line}\nTwo."), (None, clean[::-1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [r.text for r in drop_repeated_units(docs).collect()]
    assert clean in found and clean[::-1] in found and sum(line in text for text in found) == 1


def similarity(a, b):
    a, b = (Counter(tuple(t.split()[i:i + 5]) for i in range(max(1, len(t.split()) - 4))) for t in (a, b))
    return sum((a & b).values()) / sum((a | b).values())


def test_duplicate_classes_match_brute_force(spark):
    rng = random.Random(4)
    texts = []
    for _ in range(12):
        base = rng.choices(WORDS, k=rng.choice([3, 60, 200]))
        for edits in (0, 0, 1, 1, 2, 6, 20):
            copy = base[:]
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    group = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j in range(i):
            if group[i] != group[j] and similarity(a, texts[j]) >= 0.8:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    rows = [*enumerate(texts), (900, None), (901, ""), (902, " \n"), (0, texts[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = dict(map(tuple, duplicate_classes(docs).collect()))
    assert found == dict(enumerate(group)) | {900: 900, 901: 901, 902: 902}
    assert {r.doc_id for r in drop_near_duplicates(docs).collect()} == set(group) | {900, 901, 902}
    assert duplicate_classes(docs.limit(0)).count() == 0


def test_large_groups_of_edited_copies_are_one_class(spark, tmp_path):
    rng = random.Random(5)
    texts = []
    for _ in range(3):
        base = [a + b for a, b in zip(rng.choices(WORDS, k=200), rng.choices(WORDS, k=200))]
        for _ in range(15):
            copy = base[:]
            for at in rng.sample(range(200), 6):
                copy[at] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = dict(map(tuple, jobs.document_duplicate_classes(spark, str(tmp_path)).collect()))
    assert found == {i: i // 15 * 15 for i in range(45)}


def test_a_text_stays_though_another_with_its_id_has_a_copy(spark):
    copied, unique = " ".join(WORDS), " ".join(WORDS[::-1])
    rows = [(1, copied), (5, copied + " end"), (5, unique), (6, unique + " end"), (7, copied)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == [(1, copied), (5, unique)]


def test_rows_without_id_leave_only_for_a_copy_with_one(spark):
    copied, near = " ".join(WORDS), " ".join([*WORDS, "end"])
    rows = [(None, copied), (5, copied), (6, copied), (7, near), (None, " ".join(WORDS[::-1]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.doc_id, r.class_id) for r in duplicate_classes(docs).collect()} == {(None, 5), (5, 5), (6, 5), (7, 5), (None, None)}
    assert sorted(map(str, drop_near_duplicates(docs).collect())) == sorted(map(str, docs.where("doc_id = 5 or text like 'vujat%'").collect()))


def test_repeated_rows_stay_once(spark):
    rows = [(1, "some words that are repeated", "x")] * 3 + [(1, "quite another text with this id", "y"), (2, "a third text of a few words", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert sorted(map(tuple, drop_near_duplicates(docs).collect())) == sorted(set(rows))


def test_leaks_with_other_numbers_and_names(spark):
    item = "Every morning the farmer Anna sells 12 baskets of apples for 3 dollars each, and Anna keeps 12 baskets at home."
    changed = item.replace("Anna", "Boris").replace("12", "40").replace("3 dollars", "7 euros")
    mixed = item.replace("farmer Anna", "farmer Boris").replace("sells 12", "sells 40")
    filler = "some other text that has nothing to do with it at all "
    rows = [(1, filler + item), (2, filler + changed + " " + filler), (3, mixed), (4, filler * 9), (5, None), (6, ""), (7, item)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, item string")
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (4, "1 2 3 4 5 6 7 8 9 10 11")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in find_leaks(docs, benchmark).collect()}
    assert set(found) == {(1, 1), (2, 1), (7, 1)} and found[1, 1].share > 0.9 and found[7, 1].start == 0
    assert sorted(r.doc_id for r in drop_leaked(docs, benchmark).collect()) == [3, 4, 5, 6]
    assert find_leaks(docs.limit(0), benchmark).count() == find_leaks(docs, benchmark.limit(0)).count() == 0


def test_leaks_with_words_added_in_the_middle(spark):
    item = ("Every morning the old farmer sells 12 baskets of apples at the market near the river where Anna buys bread and"
            " cheese for her family before going home to cook a large pot of soup")
    changed = [item.replace("Anna", "Anna Maria"), item.replace("Anna buys", "Anna very often buys"), item.replace("near the", "twelve hundred yards from the")]
    docs = spark.createDataFrame(list(enumerate(changed)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = {r.doc_id: r.share for r in find_leaks(docs, benchmark).collect()}
    assert set(found) == {0, 1, 2} and found[0] == 1


def test_unquoted_rest_of_an_item_does_not_matter(spark):
    quoted = "Every morning the farmer called Anna sells 12 baskets of apples at the market near the river and then walks"
    item = f"{quoted} home where Anna keeps 12 baskets for later use"
    docs = spark.createDataFrame([(1, f"{quoted} into town because nobody there has seen so many people before now")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [r.doc_id for r in find_leaks(docs, benchmark).collect()] == [1]


def test_short_items_are_found_whole(spark):
    items = ["What is the capital of France?", "Who wrote Hamlet?", "Anna 12 Boris 13 Clara 14 Dora 15 Emil 16 Fritz 17", "Paris", "12 15"]
    docs = ["Some quiz: What is the capital of Peru? Nobody knew.", "They asked: Who wrote Hamlet? And so on.", "They asked: Who wrote Faust? What is the capital?",
            f"List: {items[2]} end", f"List: {items[2].replace('12', '99').replace('15', '98')} end", "Paris has 12 15", ""]
    docs = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()} == {(0, 0), (1, 1), (3, 2)}


def test_leaks_without_or_with_shared_ids(spark):
    one = "Every morning the farmer called Anna sells 12 baskets of apples at the market near the river"
    two = "Two trains leave the same station at noon and travel in opposite directions for 3 hours each"
    clean = "nothing in this long text has anything to do with trains or apples or markets anywhere near you"
    docs = [(None, one, 1), (None, clean, 2), (7, two, 3), (7, clean, 4), (7, two, 3), (8, one + " " + clean * 40_000, 5)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, row int")
    for ids in ((None, None), (5, 5), (None, 5)):
        benchmark = spark.createDataFrame(list(zip(ids, (one, two))), "item_id long, text string")
        found = sorted((str(r.doc_id), r.item_id) for r in find_leaks(docs, benchmark).collect())
        assert found == [("7", ids[1]), ("8", ids[0]), ("None", ids[0])]
        assert sorted(r.row for r in drop_leaked(docs, benchmark).collect()) == [2, 4]


def test_leaks_beside_long_rows_of_names_and_numbers(spark):
    item = "Every morning the old farmer sells apples at the market near the river where people buy bread"
    rows = [(1, "so " + "Ab Cd " * 20_000 + item), (2, "1 2.5 " * 20_000 + item), (3, "7 " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert sorted(r.doc_id for r in find_leaks(docs, benchmark).collect()) == [1, 2]
    assert [r.doc_id for r in drop_leaked(docs, benchmark).collect()] == [3]
