"""Each operator against a plain version of its rule, on small rows with odd ones among them."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

import corpus_pipeline
from tripkit.llm import (html_text, mixing, near_duplicates, neighbours, phrases, sharding, substrings,
                         warc, word_bpe)
from tripkit.llm.common import saved
from tripkit.llm.components import connected_components
from tripkit.llm.suffixes import repeated_starts
from tripkit.session import new_run_dir

# `row`, `text_key`, `kept` and `draw` clash with names the operators use.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row int, text_key string, kept string, draw int"


def made_up_texts():
    """Invented word salad: copies, near copies, shared passages, repeated lines, nulls and blanks."""
    rng = random.Random(3)
    words = [f"{a}{b}" for a in "bcdfglmnprst" for b in ("a", "en", "is", "or", "ué")]
    salad = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, base = salad(70), salad(120)
    texts = [salad(rng.randint(1, 150)) for _ in range(40)]
    texts += [f"{salad(20)} {passage} {salad(15)}" for _ in range(6)] + [base, base]
    texts += [" ".join(w if rng.random() > 0.02 else "XX" for w in base.split()) for _ in range(8)]
    texts += [None, "", " \n\t ", "one", "One", "a b " * 200, f"{salad(9)}\n" * 12, salad(5000), "wide gap end 😀"]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    texts = made_up_texts()
    rows = [(i, t, ["en", "de", None][i % 3], ["s1", "s1", "s2", None][i % 4], 0, i, "x", "y", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


def ascii_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def test_near_duplicate_groups_equal_those_of_all_pairs(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = ascii_words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = set(zip(words, words[1:])) if len(words) > 1 else set(map(tuple, [words] if words else []))
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = group[i], group[j]
                group = {k: min(a, b) if g in (a, b) else g for k, g in group.items()}
    got = near_duplicates.near_duplicate_groups(docs, near_duplicates.Similarity(shingle=2)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == \
        {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_a_candidate_group_in_several_parts_keeps_its_links(spark, docs, monkeypatch):
    how = near_duplicates.Similarity(shingle=2)
    links = lambda: sorted(map(tuple, near_duplicates.near_duplicate_groups(docs, how).select("doc_id", "component_id").collect()))
    whole = links()
    monkeypatch.setattr(near_duplicates, "GROUP_DOCS", 3)
    assert links() == whole


def test_texts_with_one_passage_in_common_are_not_all_compared(spark, monkeypatch):
    rng = random.Random(8)
    salad = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n))
    passage = salad(95)
    texts = [f"{salad(28)} {passage} {salad(28)}" for _ in range(300)]  # made-up words
    texts += [texts[3].replace(texts[3][:6], "other"), texts[90] + " end"]
    compared, compare = [], near_duplicates.with_enough_matches
    monkeypatch.setattr(near_duplicates, "with_enough_matches",
                        lambda pairs, *rest: compared.append(pairs.count()) or compare(pairs, *rest))
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in got.collect()} == {i: i for i in range(300)} | {300: 3, 301: 90}
    assert sum(compared) < 10 * len(texts)


def test_links_within_a_crowd_are_found(docs, monkeypatch):
    how = near_duplicates.Similarity(shingle=2)
    links = lambda: sorted(map(tuple, near_duplicates.near_duplicate_groups(docs, how).select("doc_id", "component_id").collect()))
    few = links()
    # Without first meetings every link has to be found among the classes that are still apart.
    monkeypatch.setattr(near_duplicates, "_first_meetings", lambda postings: postings.select("id", "id").toDF("a", "b").limit(0))
    monkeypatch.setattr(near_duplicates, "CROWD", 0)
    assert links() == few


def test_repeated_rows_and_copies_without_id_survive_deduplication_once(spark):
    rng = random.Random(6)
    salad = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 8))) for _ in range(80))
    once, landed_twice, no_id, mixed = [salad() for _ in range(20)], salad(), salad(), salad()
    rows = [(i, t) for i, t in enumerate(once)] + [(50, landed_twice)] * 2 + [(None, no_id)] * 3 + [(None, mixed), (70, mixed), (60, mixed)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = saved(stage(spark, docs, ""), "test-stages")
    assert sorted(map(str, docs.select("doc_id", "text").collect())) == sorted(
        str(Row(doc_id=i, text=t)) for i, t in [*enumerate(once), (50, landed_twice), (None, no_id), (60, mixed)])


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    assert {r["node"]: r["component"] for r in connected_components(links).collect()} == \
        {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


@pytest.mark.parametrize("crowd", [20_000, 1])
def test_repeated_strings_are_cut_as_by_comparing_all(docs, texts, crowd):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = {}
    for b in data.values():
        for k in range(len(b) - 199):
            seen[b[k:k + 200]] = seen.get(b[k:k + 200], 0) + 1
    expected = {}
    for i, b in data.items():
        gone = bytearray(len(b))
        for k in range(len(b) - 199):
            if seen[b[k:k + 200]] > 1:
                gone[k:k + 200] = b"\1" * 200
        expected[i] = (len(b), sum(gone), len(re.findall(b"\1+", gone)), bytes(x for x, g in zip(b, gone) if not g))
    got = substrings.remove_repeated_strings(docs, crowd=crowd).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept")
    assert {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in got.collect()} == expected


def test_repeated_starts_on_periodic_text():
    text = np.frombuffer(b"abcabcabcabcxyzabcabc", np.uint8)
    found = {i for i in range(len(text) - 5) if text.tobytes().find(text.tobytes()[i:i + 6], 0) != i
             or text.tobytes().find(text.tobytes()[i:i + 6], i + 1) >= 0}
    assert set(repeated_starts(text, 6).tolist()) == found


def test_passages_of_earlier_documents_are_removed(docs, texts):
    words, first = {i: (t or "").encode().split() for i, t in texts.items()}, {}
    for i, w in words.items():
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k:k + 50]), i)
    expected = {}
    for i, w in words.items():
        gone = bytearray(len(w))
        for k in range(len(w) - 49):
            if first[tuple(w[k:k + 50])] < i:
                gone[k:k + 50] = b"\1" * 50
        expected[i] = (len(w), sum(gone), sha(b" ".join(x for x, g in zip(w, gone) if not g)))
    got = phrases.remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", "kept_sha256").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == expected


def test_mix_meets_its_targets_and_repeats(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(1, 40), "en", ["a", "b", "c", None][min(3, i % 9)]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mix = lambda: mixing.mix_sources(docs).select("row.doc_id", "row.source", "size", "target", "repeats").collect()
    got = mix()
    assert sorted(map(str, got)) == sorted(map(str, mix())) and max(r["repeats"] for r in got) <= 3
    for source in ("a", "b", "c", None):
        mine = [r for r in got if r["source"] == source]
        assert abs(sum(r["size"] * r["repeats"] for r in mine) - mine[0]["target"]) <= 40


def test_water_filling_shares_out_the_excess():
    assert mixing.fill_to_weights([10, 100, 100], [5, 2, 1]) == [30, 120, 60]
    assert mixing.fill_to_weights([], []) == []


@pytest.mark.parametrize("bytes_at_once", [1, 300, 1 << 20])
def test_encoding_equals_the_tokenizer_on_whole_texts(docs, texts, bytes_at_once, monkeypatch):
    monkeypatch.setattr(word_bpe, "BUCKET_BYTES", bytes_at_once * 40)
    definition = word_bpe.read_definition(os.environ["TOKENIZER_DIR"])
    whole, expected = word_bpe.load_tokenizer(definition), {}
    for i, text in texts.items():
        ids = whole.encode(text or "", add_special_tokens=False).ids
        expected[i] = (ids, whole.decode(ids, skip_special_tokens=False))
    assert {r["doc_id"]: (r["ids"], r["decoded"]) for r in word_bpe.encode_texts(saved(docs, "texts"), definition).collect()} == expected


def test_shards_are_even_gapless_and_complete(spark):
    rows = spark.range(1003).select((F.col("id") % 400).alias("id"))
    got = sharding.shuffle_into_shards(rows, ["id"], shards=4, rows_per_block=60).collect()
    slots = {s: sorted(r["slot"] for r in got if r["shard"] == s) for s in range(4)}
    assert all(slots[s] == list(range(len(slots[s]))) for s in slots)
    assert sorted(map(len, slots.values())) == [250, 251, 251, 251]
    assert sorted(r["id"] for r in got) == sorted(i % 400 for i in range(1003))


def test_every_row_reaches_every_shard_and_slot_alike(spark):
    rows = spark.range(48).select("id")
    places = [[(r["shard"], r["slot"]) for r in sharding.shuffle_into_shards(rows, ["id"], 3, seed, 8).orderBy("id").collect()]
              for seed in range(24)]
    shards = np.array([[shard for shard, _ in run] for run in places])
    slots = np.array([[slot for _, slot in run] for run in places])
    assert all((np.bincount(run) == 16).all() for run in shards)
    # 48 rows in 24 runs: the means of rows and of runs stray little from the middle.
    assert abs(slots.mean(axis=0) - 7.5).max() < 5 * 4.61 / 24 ** 0.5
    assert abs(np.corrcoef(np.arange(48), slots.mean(axis=0))[0, 1]) < 0.6
    assert len({tuple(run) for run in shards.tolist()}) == 24


def test_hypergeometric_draws_have_the_right_mean_and_spread():
    rng, (good, bad, taken) = np.random.default_rng(0), (600, 1400, 900)
    draws = np.array([sharding.draw_hypergeometric(rng, good, bad, taken) for _ in range(4000)])
    share, n = good / (good + bad), good + bad
    spread = np.sqrt(taken * share * (1 - share) * (n - taken) / (n - 1))
    assert abs(draws.mean() - taken * share) < 5 * spread / np.sqrt(4000) and abs(draws.std() / spread - 1) < 0.06


@pytest.mark.parametrize("split", [500, 1 << 20])
def test_archives_give_back_every_page(spark, split):
    big = "x" * (17 << 20)  # longer than the separator trick allows for by itself
    pages = [(1, "http://a/ b", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (None, "u", ""), (5, "u", big), (1, "http://a/ b", "<p>é</p>")]
    path = f"{new_run_dir(spark, 'test-warc')}/a"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = warc.read_archives(spark, path, split).select("page_id", "payload_bytes", "record_type", "refers_to").collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        (1, 9, "response", None), (1, 9, "response", None), (2, 9, "revisit", 1), (3, 0, "response", None),
        (None, 0, "revisit", 3), (5, len(big), "response", None)], key=str)


def test_main_text_leaves_page_furniture_out():
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body class="has-sidebar">
      <div id="cookie-notice">We use cookies, many, many.</div><nav><a href=/>Home</a></nav>
      <article><h1>A  title</h1><p><b>First, with a <a href=x>link</a> &amp; more<br>text.<p>Second, longer
      paragraph, with commas.</p><div class="ad">Buy, now, cheap</div></article>
      <div class="comments"><p>Nice, really, nice, article.</p></div><aside>Side</aside><footer>&copy; F</footer>"""
    assert html_text.main_text(page) == "A title\nFirst, with a link & more text.\nSecond, longer paragraph, with commas."
    assert [html_text.main_text(x) for x in ("", "<nav>only</nav>", "</p></div>")] == ["", "", ""]


LONG = "".join(f"<p>Paragraph {i}, long, and with commas, {'word ' * 60}end.</p>" for i in range(5))
SHORT = "<p>In short, it works.</p>"


@pytest.mark.parametrize("wrapper", ["<form action='/x'>", "<div class='long-form'>", "<div class='page has-sidebar'>",
                                     "<div>" * 5000, "<section><p>Opening, " * 5000])
def test_main_text_survives_deep_pages_and_wrappers_named_like_furniture(wrapper):
    paragraph = "<p>A paragraph of some length, with commas, that any reader would call prose rather than a label.</p>"
    page = (f"<body><nav>Menu</nav>{wrapper}<h2>Title</h2>{paragraph * 4}<div class='sidebar'><p>Beside.</p></div>"
            f"<div class='comments'>{paragraph.replace('reader', 'commenter') * 30}</div>")
    text = html_text.main_text(page)
    assert text.count("any reader would") == 4 and "Title" in text
    assert not any(word in text for word in ("Menu", "Beside", "commenter"))


@pytest.mark.parametrize("page, ends", [
    (f"<article><h1>Title</h1><section><div>{LONG}</div></section><section><div>{LONG}</div></section></article>", 10),
    (f"<article><h1>Title</h1><section>{LONG}</section><section>{SHORT}</section></article>", 5),
    (f"<main><div><h1>Title</h1></div><div><div>{LONG}</div></div><div><div>{SHORT}</div></div></main>", 5),
    (f"<div><h1>Title</h1><div>{LONG}</div><div>{SHORT}</div></div>", 5),
    (f"<div><h1>Title</h1><div><div>{LONG}</div></div><div><div>{LONG}</div></div><div>{SHORT}</div></div>", 10),
])
def test_main_text_holds_every_section_of_an_article(page, ends):
    links = "<div><ul><li><a href=/a>Elsewhere</a></li><li><a href=/b>More</a></li></ul></div>"
    text = html_text.main_text(f"<body>{links}{page}{links}<footer>Footer</footer></body>")
    assert text.startswith("Title\n") and text.count("end.") == ends
    assert ("In short, it works." in text) == (SHORT in page)
    assert not re.search("Elsewhere|More|Footer", text)


def test_neighbours_reach_nine_tenths_of_the_true_ones(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(600, 24)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (1000, [0.0] * 24), (1100, [float("nan")] * 24), (1200, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0")).collect()
    hits = 0
    for q in range(0, 600, 100):
        distance = np.sqrt(((x.astype(float) - x[q].astype(float)) ** 2).sum(axis=1))
        mine = {r["vec_id"]: r["score"] for r in got if r["query_id"] == q}
        assert len(mine) == 10 and all(abs(distance[v] - s) < 1e-9 for v, s in mine.items())
        hits += len(set(np.argsort(distance)[1:11].tolist()) & set(mine))
    assert hits >= 54 and {r["query_id"] for r in got} == set(range(0, 600, 100))


def test_few_vectors_are_all_found(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0]), (1, [-1.0, 0.0]), (2, [-1.0, 0.0])], "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(vectors, vectors.where("vec_id = 0")).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2.0), (0, 2, 2, 2.0)]
