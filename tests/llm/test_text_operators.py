"""Text operators against brute-force versions, exact round trips and odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import itertools
import os
import random
import re
import time
import zlib

import numpy as np
import pytest

from hotspot_analytics.llm import (contamination, fertility, language, near_duplicates, packing, page_text,
                                   personal_data, token_counts, token_files, toxicity)
from hotspot_analytics.llm.tokens import TextEncoder, load_tokenizer
from pyspark.sql import functions as F

WORDS = "river stone walks under bright morning while seven quiet birds carry small letters home again".split()
ODD = [None, "", " \n\t", "one", "one two three", "é́ 日本 😀", "x " * 3000, "9" * 5000, "a@b@c.de " * 50]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", "s", "ed", ","]) for _ in range(words))


def frame(spark, texts, **extra):
    """Rows with ids from 0, a null id, a repeated row, and columns named like results."""
    rows = [(i, text, "en", i, "other") for i, text in enumerate(texts)]
    rows += [(None, texts[-1], None, 1, "other"), rows[-1]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_tokens int, kept string")


def test_near_duplicates_match_brute_force(spark):
    texts = list(ODD)
    for seed in range(12):
        words = prose(seed, 120).split()
        texts += [" ".join(words), " ".join(words).upper()]
        for edits in (1, 2, 4):
            copy = list(words)
            for place in random.Random(seed + edits).sample(range(len(copy)), edits):
                copy[place] = "changed"
            texts.append(" ".join(copy))
    rows = frame(spark, texts)
    got = near_duplicates.near_duplicates(rows, 85, 100).collect()
    assert len(got) == rows.count()

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        width = min(5, len(words))
        return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set()

    sets = [shingles(text) for text in texts]
    smallest = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
        if all(smallest[smallest[i]] == smallest[i] for i in smallest):
            break
    for row in got:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), smallest[row.doc_id])
            assert row.kept == (row.doc_id == row.component_id)


def test_near_duplicates_around_a_shared_passage(spark):
    pick = random.Random(6)
    fresh = lambda n: " ".join(f"w{pick.randrange(10 ** 9)}" for _ in range(n))
    passage, texts = fresh(240), []
    for _ in range(300):
        own = fresh(30)
        texts += [f"{passage} {own} {fresh(32)}", f"{passage} {own} {fresh(32)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {row.doc_id: row.component_id for row in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: i - i % 2 for i in range(600)}


def test_every_similar_pair_of_a_band_is_a_candidate(spark):
    pick = random.Random(8)
    fresh = lambda n: " ".join(f"w{pick.randrange(10 ** 9)}" for _ in range(n))
    passage, texts = fresh(240), []
    # Twenty similar pairs between the same two classes, among texts that share two thirds of their shingles.
    for _ in range(20):
        own = fresh(45)
        texts += [f"{passage} {own} {fresh(25)}", f"{passage} {own} {fresh(25)}"]
    texts += [f"{passage} {fresh(70)}" for _ in range(200)]
    rows = [(f"{place:04}".encode(), text) for place, text in enumerate(texts)]
    nodes = spark.createDataFrame(rows, "node binary, text string")
    classes = spark.createDataFrame([(node, b"0000" if place % 2 == 0 else b"0001")
                                     for place, (node, _) in enumerate(rows) if place < 40], "node binary, component binary")
    starred = nodes.select(F.lit(1).cast("long").alias("band"), "node", F.lit(1).alias("reach"), F.lit(b"0000").alias("centre"))
    found = {(bytes(row.a), bytes(row.b)) for row in near_duplicates._pairs_apart(starred, classes, nodes, 80, 100).collect()}
    sets = {node: set(zip(*(text.split()[i:] for i in range(5)))) for node, text in rows}
    group = {row.node: row.component for row in classes.collect()}
    alike = {(a, b) for a, b in itertools.combinations(sorted(sets), 2)
             if group.get(a, a) != group.get(b, b) and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert len(alike) == 20 and found == alike


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_library(name):
    encoder, library = TextEncoder(tokenizer(name), limit=200), load_tokenizer(tokenizer(name))
    pick = random.Random(3)
    texts = [t for t in ODD if t] + ["it's  We'll\n\n x\t y", " <|endoftext|>x <|endoftext|> ", "a\x1cb \x1d c"]
    texts += ["".join(pick.choice(" \n\tabC,.'s1é<|endoftext|>Ω ") for _ in range(40)) for _ in range(500)]
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(
            text, add_special_tokens=False).ids, repr(text)


def test_token_counts_and_files_round_trip(spark, workdir):
    texts = ODD + [prose(i, 400) for i in range(6)]
    rows, path = frame(spark, texts), tokenizer("byte_bpe_50k.json")
    library = load_tokenizer(path)
    ids = [library.encode(text or "", add_special_tokens=False).ids for text in texts]
    for row in token_counts.count_tokens(rows, path).where("doc_id is not null").collect():
        assert row.n_tokens == len(ids[row.doc_id]) and row.over_limit == (row.n_tokens > 1024)
        assert row.n_bytes == len((texts[row.doc_id] or "").encode())
    token_files.write_token_files(rows, path, f"{workdir}/files")
    read = token_files.read_token_files(spark, f"{workdir}/files").orderBy("start").collect()
    assert len(read) == rows.count()
    place = 0
    for row in read:
        assert row.start == place
        place += row.n_tokens
        if row.doc_id is not None:
            assert np.frombuffer(row.ids, "<u4").tolist() == ids[row.doc_id] + [0]
    named = [row.doc_id for row in read if row.doc_id is not None]
    assert named == sorted(named)


def test_code_lengths_are_limited_and_optimal():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 0, 89])
    free, short = token_files.code_lengths(counts, 16), token_files.code_lengths(counts, 4)
    assert free.max() == 10 and short.max() == 4 and free[10] == short[10] == 0
    for lengths in (free, short):
        assert sum(2.0 ** -n for n in lengths[lengths > 0]) == 1
    assert token_files.code_lengths(np.array([0, 7])).tolist() == [0, 1]


def test_packing_places_every_token_once(spark):
    texts = ODD + [prose(i, 50 + 40 * i) for i in range(40)]
    rows, path = frame(spark, texts), tokenizer("word_bpe_49k.json")
    pieces = packing.pack_documents(rows, path, 512).toPandas()
    library = load_tokenizer(path)
    for doc, group in pieces[pieces.doc_id.notna()].drop_duplicates(["doc_id", "piece"]).groupby("doc_id"):
        ids = np.array(library.encode(texts[int(doc)] or "", add_special_tokens=False).ids + [0], "<u4")
        assert group.length.sum() == len(ids)
        for piece in group.itertuples():
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start:piece.start + piece.length].tobytes())
    for _, group in pieces.sort_values("offset").groupby("sequence_id"):
        assert (group.length.cumsum() - group.length == group.offset).all() and group.length.sum() <= 512
    assert pieces.sequence_id.nunique() <= 1.1 * pieces.length.sum() / 512 + 1


def test_personal_data_patterns_and_masking(spark):
    model = personal_data.SpanModel()
    pick = random.Random(5)
    texts = [t for t in ODD if t] + ["".join(pick.choice("0123456789@.+- ()ab") for _ in range(60)) for _ in range(2000)]
    texts += ["4111 1111 1111 1111", "+1 (555) 010-0199 x", "to a.b@c-d.example.org.", "1.2.3.4.5.6.7.8 999.1.1.1"]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
                "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    for text in texts:
        want = []
        for kind, pattern in patterns.items():
            for match in re.finditer(pattern, text) if len(text) < 1000 else ():
                digits = re.sub("[^0-9]", "", match[0])
                if (kind == "email" or kind == "ip" and all(int(p) < 256 for p in match[0].split("."))
                        or kind == "card" and 16 <= len(digits) <= 19 and personal_data.luhn(digits)
                        or kind == "phone" and 8 <= len(digits) <= 15):
                    want.append((kind, *match.span()))
        if len(text) < 1000:
            assert personal_data.all_spans(text, model)[0] == want, text
    rows = frame(spark, ["write to me@example.org now", None])
    masked = personal_data.mask_personal_data(rows, model)
    assert masked.columns == rows.columns
    assert masked.where("doc_id = 0").first().text == "write to <email> now"


def test_span_model_learns_other_spellings():
    numbers = random.Random(2)
    examples = []
    for _ in range(80):
        text = f"+1 ({numbers.randint(200, 999)}) 555-{numbers.randint(1000, 9999)}"
        examples += personal_data.variations(text, personal_data.base_spans(text))
    model = personal_data.SpanModel()
    model.fit(examples + personal_data.other_numbers())
    assert personal_data.all_spans("call (269) 555-3296 now", model)[1] == [("phone", 5, 19)]
    assert personal_data.all_spans("on 2024-01-05 at 12:30", model)[1] == []


def test_contamination_finds_reworded_questions(spark):
    question = ("A train leaves the old station with 12 wagons and carries 40 kg of coal to Berlin "
                "before it returns with 12 empty wagons in the evening")
    changed = question.replace("12", "31").replace("40 kg", "7 miles").replace("Berlin", "Oslo")
    torn = question.replace("12 wagons and", "31 wagons and")
    docs = frame(spark, [f"Some words first. {question}. And more.", f"so {changed} then", torn, prose(1, 300), None, "", "x"])
    items = spark.createDataFrame([(7, question), (8, None), (9, ""), (None, question)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.exact for r in contamination.find_contamination(docs, items).collect()}
    assert got == {(0, 7): True, (1, 7): False}


def test_contamination_in_any_case(spark):
    question = ("Yesterday Anna and Boris met Clara near the old Vienna station while Doris and Emil "
                "went with Frida to see how 12 boats left Hamburg for Oslo")
    docs = frame(spark, [question.lower(), question.upper(), question.lower().replace("12", "31"), prose(1, 300)])
    items = spark.createDataFrame([(7, question)], "item_id long, text string")
    got = {r.doc_id: r.exact for r in contamination.find_contamination(docs, items).collect()}
    assert got == {0: True, 1: True, 2: False}


def test_page_text_without_site_furniture(spark):
    def page(body: str, extra: str = "") -> str:
        return (f"<html><head><title>t</title><script>if (a < b) x('</p>')</script></head><body><nav><a>Menu</a></nav>"
                f"<div>Our   shop</div>{body}{extra}<div class='comments'>Nice</div><footer>&copy;</footer></body></html>")

    bodies = [f"<p>Story &amp; <b>part</b> {i}<br>goes on<p>Of." for i in range(4)]
    rows = [(i, f"https://shop.example.org/{i}", page(body), "x") for i, body in enumerate(bodies)]
    rows += [(10, "https://other.example.org/", page("<article><h1>One</h1><p>Two</article>"), "x"),
             (11, None, None, "x"), (None, "u", "", "x"), (12, "u", "<p>open <b", "x"), (12, "u", "<p>open <b", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = page_text.extract_main_text(pages).collect()
    texts = {r.page_id: r.text for r in got}
    assert len(got) == len(rows) and all(r.n_chars == len(r.text) for r in got)
    assert texts[2].startswith("Story & part 2 goes on") and "shop" not in texts[2] and "Nice" not in texts[2]
    assert texts[10] == "One\n\nTwo" and texts[11] == texts[None] == ""


def test_page_text_prefers_the_story_to_teasers_and_comments(spark):
    story = "A long story about the river and the town. " * 5
    bodies = [f"<article class='teaser'>Read more</article><main><h1>River</h1><p>{story}</main>",
              f"<article><p>{story}</article><article class='comment'>Well said</article>"]
    # Pages without an article element: what a site repeats goes, but not its headings and short answers.
    bodies += [f"<div><ul><li>Home<li>Shop</ul></div><h2>References</h2><p>{story} {i}<p>Yes" for i in range(6)]
    pages = spark.createDataFrame([(i, f"https://{'a' if i > 1 else i}.example.org/{i}", body)
                                   for i, body in enumerate(bodies)], "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in page_text.extract_main_text(pages).collect()}
    assert texts[0] == f"River\n\n{story.strip()}" and texts[1] == story.strip()
    assert all(texts[i + 2] == f"References\n\n{story.strip()} {i}\n\nYes" for i in range(6))


def test_pages_of_unclosed_tags_are_read_in_linear_time():
    for piece in ("<a ", "<a", "<!", "<a '", '<a "', "<div></p>", "<!--"):
        start = time.monotonic()
        page_text.main_text(page_text.parse(piece * (400_000 // len(piece))), set())
        assert time.monotonic() - start < 10, piece


def test_quality_bands_follow_the_script_without_languages(spark):
    chinese = "石头河流早晨安静鸟儿小信回家明亮走路七个下面"
    pick = random.Random(2)
    texts = [prose(i, 80) for i in range(12)]
    texts += [" ".join("".join(pick.choices(chinese, k=8)) for _ in range(80)) for _ in range(4)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = fertility.quality_verdicts(docs, tokenizer("piece_bpe_32k.model")).collect()
    assert all(row.kept for row in got)
    assert [fertility.main_script(t) for t in (None, "12 !", "ab", "ж ab", "жя", "漢字a")] == [
        "und", "und", "LATIN", "LATIN", "CYRILLIC", "CJK"]


def test_quality_statistics_match_brute_force(spark):
    texts = ODD + [prose(i, 80) for i in range(8)] + ["a b c d\na b c d\n\n \nx <|>"] + ["## ".join(prose(99, 90).split(" "))]
    rows = frame(spark, texts)
    got = fertility.quality_verdicts(rows, tokenizer("piece_bpe_32k.model")).collect()
    assert len(got) == rows.count()
    for row in (r for r in got if r.doc_id is not None):
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        twice = {w for w in windows if windows.count(w) > 1} if len(windows) < 500 else set(windows)
        inside = {i + k for i, w in enumerate(windows) if w in twice for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))
        assert row.base_failed == (len(words) < 50 or 2 * len(inside) > len(words))
    kept = {r.doc_id for r in got if r.kept}
    assert set(range(len(ODD), len(ODD) + 8)) <= kept and len(texts) - 1 not in kept


def test_quality_keeps_long_texts(spark):
    pick = random.Random(4)
    letters = "etaoinshrdlu"
    names = ["".join(pick.choices(letters, k=pick.randint(2, 9))) for _ in range(3000)]
    common = [1 / (i + 3) for i in range(len(names))]
    texts = [" ".join(pick.choices(names, common, k=n)) for n in [150] * 9 + [60_000]]
    got = fertility.quality_verdicts(frame(spark, texts), tokenizer("piece_bpe_32k.model")).collect()
    assert all(row.kept for row in got)
    few = [" ".join(pick.choices(names[:12], k=2000))]
    got = fertility.quality_verdicts(frame(spark, few + texts), tokenizer("piece_bpe_32k.model")).collect()
    assert not [row for row in got if row.doc_id == 0][0].kept


def test_quality_measures_long_words(spark):
    pick = random.Random(8)
    # Encoded data and a key, both made up for the test.
    blob = " ".join("".join(pick.choices("ABCDEFghijklmnop0123456789+/", k=76)) for _ in range(40))
    key = "".join(pick.choices("0123456789abcdef", k=40))
    texts = [prose(i, 80) for i in range(8)] + [f"{prose(8, 80)} {key}", f"{prose(9, 80)} {blob}"]
    got = fertility.quality_verdicts(frame(spark, texts), tokenizer("piece_bpe_32k.model")).collect()
    assert {row.doc_id for row in got if row.kept and row.doc_id is not None} == set(range(9))
    pieces, hashes = fertility.WordPieces(tokenizer("piece_bpe_32k.model")), fertility.WordHashes()
    for text in ("достопримечательность " * 3, "石头在明亮的早晨下面安静地走回家 " * 3):
        values = dict(zip(fertility._TEXT_COLUMNS, fertility.measure(text, pieces, hashes)))
        assert values["n_tokens"] == sum(len(pieces.model.encode(word)) for word in text.split())
        assert values["letters_per_token"] == sum(map(str.isalpha, text)) / values["n_tokens"]


def test_language_held_out_accuracy(spark):
    other = "der stein liegt unter dem hellen morgen während sieben stille vögel kleine briefe nach hause tragen".split()
    german = [" ".join(random.Random(i).choices(other, k=30)) for i in range(40)]
    rows = [(2 * i, prose(i, 30), "en") for i in range(40)] + [(2 * i + 1, g, "de") for i, g in enumerate(german)]
    docs = spark.createDataFrame(rows + [(100, None, "en"), (101, "12 !", "de"), (102, "ok", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.identify_language(docs, docs.where("doc_id < 40")).collect()}
    assert all(got[i].lang_pred == ("de" if i % 2 else "en") for i in range(40, 80))
    assert got[100].lang_pred == got[101].lang_pred == "und" and 0 <= got[102].score <= 1
    nothing = language.identify_language(docs, docs.limit(0)).select("lang_pred").distinct().collect()
    assert [r.lang_pred for r in nothing] == ["und"]


def test_toxicity_held_out_accuracy(spark):
    insults = ["blockhead", "numbskull", "nitwit"]
    rows = []
    for i in range(400):
        words = prose(i, 60).split()
        if i % 4 == 0:
            for place in (5, 25, 45):
                words[place] = insults[(i + place) % 3]
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "", None), (902, "you blockheads and nitwits", None)],
                                 "doc_id long, text string, toxic int")
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, docs.where("doc_id < 260")).collect()}
    right = [got[i].predicted == int(i % 4 == 0) for i in range(260, 400)]
    assert sum(right) / len(right) > 0.95
    assert got[900].predicted == got[901].predicted == 0
    assert {r.score < 0.01 for r in toxicity.score_toxicity(docs, docs.limit(0)).collect()} == {True}


def test_empty_tables(spark):
    none = frame(spark, ["x"]).limit(0)
    path = tokenizer("byte_bpe_50k.json")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert packing.pack_documents(none, path).count() == 0
    assert token_counts.count_tokens(none, path).count() == 0
    assert fertility.quality_verdicts(none, tokenizer("piece_bpe_32k.model")).count() == 0
    assert personal_data.find_personal_data(none).count() == 0
    assert contamination.find_contamination(none, none.select(F.col("doc_id").alias("item_id"), "text")).count() == 0
    assert page_text.extract_main_text(none.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url"),
                                                   F.col("text").alias("html"))).count() == 0


def test_empty_token_files(spark, workdir):
    token_files.write_token_files(frame(spark, ["x"]).limit(0), tokenizer("byte_bpe_50k.json"), f"{workdir}/files")
    assert token_files.token_file_index(spark, f"{workdir}/files").count() == 0


def test_pipeline_keeps_one_clean_copy(spark):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    clean = [prose(i, 120) for i in range(6)]
    docs = frame(spark, clean + [clean[0] + " end", "too short", None])
    kept = corpus_pipeline.keep_quality(spark, docs, "")
    one = corpus_pipeline.keep_one_copy(spark, kept, "")
    assert one.columns == docs.columns and one.count() == 6


def test_text_of_emoji_has_no_language():
    table = language.letter_table()
    assert len(language.ngrams("😀 🎉 12", table)) == 0 and len(language.ngrams("😀 𐐷𐐲", table)) > 0


def test_toxicity_reads_words_of_any_length_and_every_pair():
    insult = "idiot"
    for word in ("x" * 70 + "-" + insult, "好" * 100 + insult + "好" * 100, insult):
        assert any(insult in part for part in toxicity.words_of(f"hello {word}"))
        letters = {letter for part in toxicity.words_of(word) for letter in part}
        assert letters == set(word)
    margins = toxicity.WordMargins(np.zeros(toxicity.BUCKETS))
    margins.update(a=2.0, b=1.5, c=-1.0)
    pair = toxicity.score_text("a b", margins, 0.0)
    assert toxicity.score_text("c a b c", margins, 0.0) == toxicity.score_text("c c a b", margins, 0.0) == pair


def test_contamination_finds_the_exact_question_behind_a_variant(spark):
    question = ("A baker sells 12 loaves in the morning and 12 rolls after lunch while 30 people wait outside "
                "for the shop to open again in the evening")
    variant = question.replace("12 rolls", "17 rolls")  # two values for one number: another question
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"{variant}. Now the next one. {question}."), (2, variant), (3, question)],
                                 "doc_id long, text string")
    got = {r.doc_id: r.exact for r in contamination.find_contamination(docs, items).collect()}
    assert got == {1: True, 3: True}


def test_pipeline_stages_ignore_columns_named_like_their_own(spark):
    import corpus_pipeline
    text = prose(1, 200)
    docs = spark.createDataFrame([(1, text, "en", 0, 0, 0), (2, "short", "en", 0, 0, 0)],
                                 "doc_id long, text string, lang string, passed int, first int, leak int")
    for stage in (corpus_pipeline.keep_quality, corpus_pipeline.keep_one_copy):
        docs = stage(spark, docs, "")
        assert [row.doc_id for row in docs.collect()] == [1]


def test_caches_do_not_keep_text_without_spaces():
    encoder = TextEncoder(tokenizer("byte_bpe_50k.json"))
    text = "".join(random.Random(1).choices("日本語漢字仮名", k=5000))
    ids = encoder.encode(f"{text} {text}")
    assert len(ids) // 4 == len(encoder.library.encode(f"{text} {text}", add_special_tokens=False).ids)
    assert max(map(len, [*encoder, *encoder.line_start]), default=0) <= 64


def test_lower_case_templates_have_no_names(spark):
    # The last word begins with a capital that has no lower-case form.
    text = F.lit("ask Anna for 12 km of \U0001d400bc")
    row = spark.range(1).select(contamination.template(text), contamination.template(text, names=False)).first()
    assert tuple(row) == ("ask P for N U of P", "ask anna for N U of \U0001d400bc")
