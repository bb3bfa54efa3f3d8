"""Corpus operators against plain-Python versions, on small texts made up for the tests.

Names, numbers and secrets in these texts are invented.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from postpulse.llm.bpe import WordBpe, cut, encode_documents
from postpulse.llm.contamination import Pattern, find_test_items
from postpulse.llm.lexicon import Lexicon, compile_lexicon
from postpulse.llm.main_text import _Inputs, example_page, extract_main_text, label_blocks, train_labeller
from postpulse.llm.quality_model import score_quality
from postpulse.llm.repeated_spans import previous_factors, remove_repeated_spans
from postpulse.llm.repetition_rules import apply_repetition_rules, repeat_lengths
from postpulse.llm.shingle_links import near_duplicate_groups
from postpulse.llm.surrogates import assign_surrogates, replace_personal_data
from postpulse.llm.token_lengths import length_histogram, token_lengths
from postpulse.llm.url_filter import judge_urls

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t ", "one", "One two\x0bthree four", "É\x00ß 日本語 " * 3, "x" * 5000]


@pytest.fixture(scope="module")
def texts():
    """Odd texts, copies, near copies of one long text, and passages that several texts share."""
    rng = random.Random(8)
    say = lambda n: " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(n))
    base, passage, found = say(120).split(), say(30), [*ODD, *ODD]
    for _ in range(60):
        near = list(base)
        for _ in range(rng.randint(0, 6)):
            near[rng.randrange(120)] = say(1)
        found.append(" ".join(near))
    found += [f"{say(rng.randint(0, 40))} {passage}\n{say(rng.randint(0, 40))}" for _ in range(30)]
    found += [say(rng.randint(1, 12)) for _ in range(30)] + [found[20].upper()]
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def documents(spark, texts):
    """The texts, with extra columns named like those that operators make for themselves."""
    return spark.createDataFrame([(i, t, 1, "x", 2) for i, t in texts.items()], "doc_id long, text string, id int, row string, size int")


@pytest.fixture(scope="module")
def empty(documents):
    return documents.where("false")


def test_groups_equal_all_pairs(documents, empty, texts):
    sets = {}
    for i, text in texts.items():
        words = WORDS.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_groups(documents).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    assert near_duplicate_groups(empty).count() == 0


def test_repeated_spans_equal_all_strings(documents, empty, texts):
    earlier: set[bytes] = set()
    expected = {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        strings = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {k + d for k, s in enumerate(strings) if s in earlier for d in range(50)}
        earlier.update(strings)
        expected[i] = (len(data), len(gone), hashlib.sha256(bytes(b for k, b in enumerate(data) if k not in gone)).hexdigest())
    found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["kept_sha256"]) for r in remove_repeated_spans(documents).collect()}
    assert found == expected
    assert remove_repeated_spans(empty).count() == 0
    unnamed = documents.select(F.lit(None).cast("long").alias("doc_id"), "text").where(F.length("text") > 60)
    assert not remove_repeated_spans(unnamed.unionByName(documents.select("doc_id", "text").limit(5))).where("n_removed > 0 and doc_id is null").count()


def test_previous_factors_equal_all_comparisons():
    generator = np.random.default_rng(3)
    strings = generator.integers(0, 2, (300, 8)).astype(np.uint8)
    documents = generator.integers(0, 40, 300)
    common = lambda a, b: next((k for k in range(8) if a[k] != b[k]), 8)
    expected = [max((common(s, t) for t, e in zip(strings, documents, strict=True) if e < d), default=0)
                for s, d in zip(strings, documents, strict=True)]
    assert previous_factors(strings, documents).tolist() == expected


def test_repeated_spans_of_a_passage_in_very_many_documents(spark):
    passage = "the same long passage stands in each of these many documents, word for word"
    rows = [(i, f"{i} {passage} {i * i}") for i in range(9_000)]
    found = remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string"))
    earlier: set[str] = set()
    expected = {}
    for i, text in rows:
        strings = [text[k : k + 50] for k in range(len(text) - 49)]
        expected[i] = len({k + d for k, s in enumerate(strings) if s in earlier for d in range(50)})
        earlier.update(strings)
    assert {r["doc_id"]: r["n_removed"] for r in found.collect()} == expected


def test_bpe_equals_the_library(documents, empty, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for row in encode_documents(documents, path).collect():
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == ids and row["n_tokens"] == len(ids)
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert encode_documents(empty, path).count() == 0
    with open(path, encoding="utf-8") as file:
        rules = WordBpe(file.read())
    for text in ("ΑΣ İs é don't<|endoftext|>x", "a\x1cb \x85 c\xa0d", "ab" * 400):
        assert [i for ids in rules.encode(cut(text)) for i in ids] == library.encode(text, add_special_tokens=False).ids


def test_a_word_is_merged_once_however_it_is_written(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        rules = WordBpe(file.read())
    merged, merge = [], WordBpe._merge
    monkeypatch.setattr(WordBpe, "_merge", lambda self, words: merged.extend(map(str, words)) or merge(self, words))
    ids = rules.encode(["zyqua", "Zyqua,", "(ZYQUA)", "zyqua"])
    assert ids[0] == ids[3] == ids[1][:-1] == ids[2][1:-1]
    assert sum("zyqua" in word for word in merged) == 1


def test_lexicon_finds_its_words_only(tmp_path):
    rng = random.Random(1)
    words = {bytes(rng.choices(b"abc", k=rng.randint(1, 7))): [rng.randrange(99) for _ in range(rng.randint(0, 3))] for _ in range(300)}
    (tmp_path / "lexicon").write_bytes(compile_lexicon(words))
    asked = [*words, b"", b"abcabcabc", b"d"] + [w + b"a" for w in words]
    assert Lexicon(str(tmp_path / "lexicon")).find(asked) == [words.get(w) for w in asked]


def test_surrogates_hide_every_value_and_keep_what_belongs_together(spark, empty):
    rows = [(1, "Write to jo.an@mail.example.com or +1 (017) 555-7713. Mrs. Anna Smith met Mr. Smith."),
            (2, 'Again jo.an@mail.example.com from 97.51.17.173, token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"'),
            (2, "Card 4539 1488 0343 6467."), (3, None), (4, ""), (None, "In 2024 we saw 12 birds.")]
    found = replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key", count_column="n").collect()
    joined = "\n".join(r["text"] or "" for r in found)
    for value in ("jo.an@", "555-7713", "Anna", "Smith", "97.51.17.173", "04dbebab", "4539 1488"):
        assert value not in joined
    assert len(found) == 6 and len(set(re.findall(r"\S+@\S+\.com", joined))) == 1
    assert re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}\. Mrs\. [A-Z][a-z]+ [A-Z][a-z]+ met Mr\. [A-Z]", joined)
    assert "In 2024 we saw 12 birds." in joined
    assert replace_personal_data(empty, "key").count() == 0


def test_surrogates_cover_whole_names_and_all_their_mentions(spark):
    # All people and numbers are made up for the test.
    rows = [(1, "Mr. John Fitzgerald Kennedy-Low met Mr. J. R. Smith. The end."), (2, "Smith? Mrs. Anna van der Smith came. Smith's dog saw Anna. The Paris dog."),
            (3, "Smith is a trade."), (4, "Call 415 555 0132, 020 7946 0958 or (020) 7946 0958."), (5, "From 2001:db8::8a2e:370:7334 at 12:30:45, std::move, on 05 12 2024.")]
    found = {r[0]: r for r in replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key", count_column="n").collect()}
    name = "([A-Z][a-z]+)"
    assert re.fullmatch(rf"Mr\. {name} {name} {name}-{name} met Mr\. [A-Z]\. [A-Z]\. {name}\. The end\.", found[1]["text"])
    match = re.fullmatch(rf"{name}\? Mrs\. {name} van der {name} came\. {name}'s dog saw {name}\. The Paris dog\.", found[2]["text"])
    assert match and match[1] == match[3] == match[4] and match[2] == match[5]
    assert not re.search("John|Fitz|Kennedy|Low|J\\.|Smith|Anna", found[1]["text"] + found[2]["text"])
    assert found[3]["text"] == rows[2][1]
    assert re.fullmatch(r"Call \d{3} \d{3} \d{4}, \d{3} \d{4} \d{4} or \(\d{3}\) \d{4} \d{4}\.", found[4]["text"])
    assert not re.search("0132|0958", found[4]["text"])
    assert re.fullmatch(r"From (?!2001)[0-9a-f]{4}:[0-9a-f]{3}::[0-9a-f]{4}:\d{3}:\d{4} at 12:30:45, std::move, on 05 12 2024\.", found[5]["text"])
    assert [found[i]["n"] for i in range(1, 6)] == [7, 5, 0, 3, 1]


def test_surrogates_of_many_names_are_names(spark):
    values = spark.range(20_000).select(F.lit("woman").alias("kind"), F.format_string("Name%d", F.col("id")).alias("value"))
    found = [r["surrogate"] for r in assign_surrogates(values, "key").collect()]
    assert len(found) == 20_000 == len(set(found)) and all(re.fullmatch("[A-Z][a-z]+", name) for name in found)


def test_surrogates_of_a_small_range_stay_distinct(spark):
    values = spark.range(900).select(F.lit("phone").alias("kind"), F.format_string("1-%03d", F.col("id")).alias("value"))
    found = assign_surrogates(values, "key").collect()
    assert len(found) == 900 == len({r["surrogate"] for r in found})
    assert not {r["surrogate"] for r in found} & {r["value"] for r in found}


def test_quality_is_learned(spark, empty):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choice(("sun", "moon", "tree")) + "$$$" * (i % 2) for _ in range(60))) for i in range(120)]
    documents = spark.createDataFrame([*rows, (900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i, _ in rows], "doc_id long, quality int")
    scored = score_quality(documents, labels).collect()
    held_out = [r for r in scored if r["held_out"] and r["doc_id"] < 900]
    assert held_out and all(r["predicted"] == 1 - r["doc_id"] % 2 for r in held_out)
    assert len(scored) == 121 and score_quality(empty, labels.where("false")).count() == 0


def test_pipeline_tells_rows_apart_without_ids(spark, tmp_path):
    say = lambda word: " ".join(f"{word}{i}" for i in range(30))
    rows = [(None, say("a")), (None, say("b")), (5, say("c")), (5, say("c")), (5, say("d")), (3, say("a")), (7, f"x {say('e')}"), (None, None)]
    spark.createDataFrame([(5, 1), (3, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, say("e"))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:3]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
    found = Counter((r["doc_id"], r["text"]) for r in docs.collect())
    assert found == Counter([(None, say("b")), (5, say("c")), (5, say("d")), (3, say("a")), (None, None)])


def test_repeats_equal_all_suffix_pairs():
    rng = random.Random(2)
    for _ in range(150):
        docs = [[rng.randint(0, 2) for _ in range(rng.randint(0, 12))] for _ in range(rng.randint(1, 4))]
        same = lambda d, i, j: next(k for k in range(99) if max(i, j) + k >= len(d) or d[i + k] != d[j + k])
        expected = [max([0] + [same(d, i, j) for j in range(len(d)) if j != i]) for d in docs for i in range(len(d))]
        flat = np.array([w for d in docs for w in d], int), np.array([i for i, d in enumerate(docs) for _ in d], int)
        assert repeat_lengths(*flat).tolist() == expected


def test_repetition_rules(documents, empty, texts, spark):
    for row in apply_repetition_rules(documents).collect():
        words = WORDS.findall(texts[row["doc_id"]] or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        twice = {i + d for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for d in range(3)}
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(twice))
    clean = " ".join(f"w{i}" for i in range(200))
    part = " ".join(f"v{i}" for i in range(60))
    rows = spark.createDataFrame([(1, clean), (2, f"{clean} {part}\n{part}")], "doc_id long, text string")
    assert {r["doc_id"]: r["kept"] for r in apply_repetition_rules(rows).collect()} == {1: True, 2: False}
    assert apply_repetition_rules(empty).count() == 0


def test_closest_match_equals_the_edit_table():
    rng = random.Random(1)
    for _ in range(150):
        item, text = ("".join(rng.choices("abc", k=rng.randint(1, n))) for n in (12, 30))
        above = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            row = [i]
            for j, b in enumerate(text, 1):
                row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (a != b)))
            above = row
        assert Pattern(item).distance(text) == min(above)


def test_items_are_found_with_edits(spark, documents, empty):
    item = "which of these rivers flows into the northern sea after it has crossed the old border town"
    rows = [(1, f"Intro. {item.upper()} End."), (2, f"x {item.replace('rivers', 'river').replace('old', 'odd')} y"), (3, item[:40]), (4, None)]
    items = spark.createDataFrame([(7, item), (8, item), (9, None), (10, "")], "item_id long, text string")
    found = find_test_items(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {tuple(r) for r in found} == {(1, 7, 0), (1, 8, 0), (2, 7, 2), (2, 8, 2)}
    assert find_test_items(documents, items.where("false")).count() == 0 == find_test_items(empty, items).count()


def test_items_that_repeat_a_phrase_are_found_with_edits(spark):
    phrase, end = "red foxes run", "past old barns"
    item = phrase + phrase + end
    texts = [f"so {phrase.replace('x', 'k')}{phrase}{end} it went", f"so {phrase}{phrase.replace('x', 'k')}{end}", f"{phrase * 3}{end}", phrase * 4]
    found = find_test_items(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                            spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert {tuple(r) for r in found} == {(0, 7, 1), (1, 7, 1), (2, 7, 0)}


def test_main_text(spark):
    page = ("<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>"
            "<article><h1>Big &amp; old</h1><p>First   line<br>goes on <b>here</b>.<p>Second one, which is a bit longer.</article>"
            "<section class=comments><p>Nice post!</p></section><footer>&copy; 2024 all rights reserved</footer></body></html>")
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
    assert found == {1: "Big & old\n\nFirst line goes on here.\n\nSecond one, which is a bit longer.", 2: "", 3: ""}
    rng, inputs = random.Random(77), _Inputs()
    examples = [example_page(rng) for _ in range(200)]
    labels = label_blocks([inputs.of(blocks) for blocks, _ in examples], train_labeller())
    right = sum(int((found == (np.array(wanted) > 0)).sum()) for found, (_, wanted) in zip(labels, examples))
    assert right > 0.97 * sum(len(wanted) for _, wanted in examples)


def test_urls(spark):
    urls = ["https://Shop.Example.com/en/x?y#z", "http://a.net", "nonsense", None, "https://casino-pills.example.org/en/5", "https://www.example.com/en/"]
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/")]
    found = [tuple(r)[1:] for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).orderBy("page_id").collect()]
    assert found == [("shop.example.com", "/en/x", "example.com/en/", "block"), ("a.net", "", None, "allow"), ("", "", None, "allow"),
                     ("", "", None, "allow"), ("casino-pills.example.org", "/en/5", None, "block"), ("www.example.com", "/en/", "www.example.com/en/", "allow")]


def test_length_histogram(documents, empty):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    lengths = [r[0] for r in token_lengths(documents, ranks).collect()]
    for row in length_histogram(token_lengths(documents, ranks)).collect():
        assert row["documents"] == lengths.count(row["n_tokens"])
        assert row["truncated_total"] == sum(min(n, row["n_tokens"]) for n in lengths)
        assert row["tokens_over"] == sum(n for n in lengths if n > row["n_tokens"])
    assert length_histogram(token_lengths(empty, ranks)).count() == 0


def test_surrogates_of_names_without_a_gender_and_in_greek(spark):
    """All names are made up."""
    texts = ["Dr. John Smith and Prof. Anna Lee wrote. My name is Peter Brown. Smith left.", "Mr. Παπαδόπουλος came", "Ich heiße Max Müller.", "The Dr said so"]
    rows = replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), "key").orderBy("doc_id").collect()
    first, greek, german, same = (r["text"] for r in rows)
    assert not re.search("John|Smith|Anna|Lee|Peter|Brown", first) and re.search(r"^Dr. \w+ (\w+) and Prof. .* \1 left\.$", first)
    assert re.fullmatch(r"Mr\. [\u0370-\u03ff]+ came", greek) and "Παπ" not in greek
    assert re.fullmatch(r"Ich heiße \w+ \w+\.", german) and "Max" not in german and same == texts[3]
