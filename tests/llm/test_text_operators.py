"""Each text operator against a brute-force version on small rows, odd rows included."""

import random
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dwellspark.llm import suffix_dedup
from dwellspark.llm.components import connected_components
from dwellspark.llm.decontaminate import contaminated
from dwellspark.llm.html_text import Page, extract_text
from dwellspark.llm.language_id import identify_languages, keep_identified
from dwellspark.llm.line_dedup import remove_repeated_lines
from dwellspark.llm.lz_fingerprint import compare_edited, fingerprint, text_of
from dwellspark.llm.packing import Bins, pack_documents, packed_sequences
from dwellspark.llm.range_coder import decode, encode
from dwellspark.llm.simhash import near_duplicate_groups
from dwellspark.llm.suffix_dedup import repeated_passages
from dwellspark.llm.token_files import read_tokens, write_tokens
from dwellspark.llm.tokens import WordIds, vocabulary_path
from dwellspark.llm.toxicity import rate_toxicity
from dwellspark.session import work_dir

DOCS = "doc_id long, text string, lang string, source string"
WORDS = [a + b for a in "ka mo ri tu pe sa lo ni".split() for b in "ra mi to ku ne so li pa".split()]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def docs_of(spark, texts, **columns):
    """Documents numbered from 10; None, empty texts and repeated rows are the caller's."""
    rows = [(10 + i, t, None, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).withColumns({k: F.lit(v) for k, v in columns.items()})


def rows_of(df, *columns):
    return {tuple(r[c] for c in columns) for r in df.collect()}


def test_connected_components_match_union_find(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 460)]
    lowest = {n: n for pair in links for n in pair}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert rows_of(found, "node", "component") == {(n, low) for n, low in lowest.items() if n != low}


def test_short_items_and_scripts_without_spaces_leak_whole(spark):
    # Invented benchmark items and documents.
    items = [(1, "Which river floods?"), (2, "空は青い。"), (3, "山の上に雪がある"), (4, "!?"), (5, "")]
    texts = ["So: which RIVER floods", "which river never floods", "昨日、空は青い。そう言った", "山の上に雪がある。", "青い空は", None, "!?"]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contaminated(docs_of(spark, texts), benchmark)
    assert rows_of(found, "doc_id", "item_id", "coverage") == {(10, 1, 1.0), (12, 2, 1.0), (13, 3, 1.0)}


def slow_simhash(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(1)
    long_text = sentence(rng, 400)
    texts = [None, "", " \t", "Ab", "ab", long_text, long_text.upper(), "É b c", *[sentence(rng, 4) for _ in range(60)]]
    texts += [" ".join([*long_text.split()[:k], "xx", *long_text.split()[k + 1:]]) for k in range(0, 400, 20)]
    marks = [slow_simhash(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, j in combinations(range(len(texts)), 2):
            if (marks[i] ^ marks[j]).bit_count() <= 2:
                group[i] = group[j] = min(group[i], group[j])
    docs = docs_of(spark, texts, component_id=1, node="x")
    found = rows_of(near_duplicate_groups(docs), "doc_id", "fingerprint", "component_id")
    assert found == {(10 + i, f"{m:016x}", 10 + g) for i, (m, g) in enumerate(zip(marks, group, strict=True))}
    assert len(set(group)) < len(texts) - 20
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_repeated_lines_go_after_their_first_place(spark):
    texts = ["a\nb\nc\nd", "x\n a\nb \n\nc\nd\ny", "a\nb", None, "", "q\nq\nq\nq\nq", "b\nc\nd\nb\nc\nd"]
    out = {r.doc_id: (r.text, r.lines_removed) for r in remove_repeated_lines(docs_of(spark, texts, covered=1)).collect()}
    assert out == {10: ("a\nb\nc\nd", 0), 11: ("x\ny", 4), 12: ("a\nb", 0), 13: (None, 0), 14: ("", 0),
                   15: ("q\nq\nq", 2), 16: ("", 6)}
    assert remove_repeated_lines(docs_of(spark, texts).limit(0)).count() == 0


def test_leaks_are_found_reordered_and_clean_documents_stay(spark):
    rng = random.Random(2)
    items = [sentence(rng, 30) for _ in range(5)]
    first, second = items[0].split()[:15], items[0].split()[15:]
    texts = [sentence(rng, 50) + " " + items[1].upper() + ". " + sentence(rng, 9), " ".join([*second, "and", *first]),
             " ".join(first[:10]), sentence(rng, 200), None, "", items[2].replace(" ", ", ")]
    benchmark = spark.createDataFrame([*enumerate(items), (7, None), (8, "too short"), (None, "x"), (9, items[2])],
                                      "item_id long, text string")
    docs = docs_of(spark, texts, seed=3)
    found = {(r.doc_id, r.item_id): r for r in contaminated(docs.union(docs), benchmark).collect()}
    assert set(found) == {(10, 1), (11, 0), (16, 2), (16, 9)}
    assert all(r.coverage == pytest.approx(1) for r in found.values())
    assert sorted((t.item_start, t.words) for t in found[11, 0].tiles) == [(0, 15), (15, 15)]
    assert contaminated(docs, benchmark.limit(0)).count() == contaminated(docs.limit(0), benchmark).count() == 0


def test_languages_are_learnt_from_open_rows(spark):
    """Two made-up languages with different letters."""
    rng = random.Random(3)
    rows = []
    for i in range(240):
        lang = ("aa", "bb")[i % 2]
        rows.append((i, " ".join(rng.choice(WORDS)[::-1 if i % 2 else 1] for _ in range(40)), lang, None))
    rows += [(900, None, "aa", None), (901, "12 %", "bb", None), (902, rows[0][1], None, None), (903, "", None, None)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("score", F.lit("x"))
    found = {r.doc_id: r for r in identify_languages(docs).collect()}
    assert all(found[i].held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i in found)
    assert np.mean([found[i].lang_pred == rows[i][2] for i in range(240) if found[i].held_out]) > 0.95
    assert {(found[i].lang_pred, found[i].score) for i in (900, 901, 903)} == {("und", 0.0)}
    assert rows_of(keep_identified(docs), "doc_id").isdisjoint({(900,), (901,), (903,)})
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert rows_of(identify_languages(unlabelled), "lang_pred") == {("und",)}
    assert rows_of(keep_identified(unlabelled), "doc_id") == {(i,) for i in [*range(240), 902]}


def test_toxic_words_are_learnt(spark):
    """Made-up texts; the word `zug` marks the toxic ones."""
    rng = random.Random(4)
    texts = [sentence(rng, 30) + " zug" * (i % 4 == 0) + " end" * (i % 3 == 0) for i in range(400)] + [None, ""]
    labels = spark.createDataFrame([(10 + i, int(i % 3 == 0), int(i % 4 == 0)) for i in range(300)] + [(None, 1, 1), (11, None, None)],
                                   "doc_id long, quality int, toxic int")
    found = {r.doc_id: r.flagged for r in rate_toxicity(docs_of(spark, texts), labels).collect()}
    assert found == {10 + i: i % 4 == 0 and i < 400 for i in range(402)}
    assert rows_of(rate_toxicity(docs_of(spark, texts), labels.limit(0)), "flagged") == {(False,)}


def test_word_ids_equal_whole_encoding():
    encoder, rng = WordIds(vocabulary_path()), random.Random(6)
    bits = ["a", "b'", "'s", "\n", " ", "  ", "\t", ".", ",", "1", "é", "²", "　", "\x1c", "Z", "#", "\r\n", "ß"]
    for _ in range(5000):
        text = "".join(rng.choice(bits) for _ in range(rng.randint(0, 9)))
        assert encoder.encode(text) == encoder.whole(text), repr(text)


def test_words_of_letters_need_no_splitting(monkeypatch):
    encoder, rng = WordIds(vocabulary_path()), random.Random(8)
    texts = ["".join(rng.choice("aeThinrsZ ") for _ in range(40)).strip() for _ in range(300)]
    texts = [" ".join(t.split()) for t in texts]
    expected = [encoder.whole(t) for t in texts]
    monkeypatch.setattr(encoder, "whole", None)
    assert [encoder.encode(t) for t in texts] == expected


@pytest.mark.parametrize("end", ["", "\n", "\n\nlast", " more\nwords"])
def test_word_ids_of_many_lines_without_spaces(end):
    encoder, rng = WordIds(vocabulary_path()), random.Random(13)
    text = "\n".join(rng.choice(WORDS) + rng.choice(["", ".", "'s", "7"]) for _ in range(5000)) + end
    assert encoder.encode(text) == encoder.whole(text)
    assert encoder.encode("a " + text) == encoder.whole("a " + text)


@pytest.mark.parametrize("size", [0, 1, 7, 100, 4097])
@pytest.mark.parametrize("kinds", [1, 3, 50257])
def test_range_coder_round_trip(size, kinds):
    ids = np.random.default_rng(size).integers(0, kinds, size).astype("<u4")
    data = encode(ids, 1024)
    assert (decode(data) == ids).all()
    if size > 10:
        damaged = bytearray(data)
        damaged[20] ^= 1
        with pytest.raises(ValueError, match="damaged"):
            decode(bytes(damaged))


def expected_ids(texts, end):
    tokenizer = Tokenizer.from_file(vocabulary_path())
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, end], "<u4") for t in texts]


def test_token_files_return_every_document(spark):
    rng = random.Random(7)
    texts = [None, "", "a  b", *[sentence(rng, rng.randint(1, 300)) for _ in range(40)]]
    path = work_dir(spark, "tokens")
    write_tokens(docs_of(spark, texts, part=1).repartition(5), path, vocabulary_path())
    ids, start, want = expected_ids(texts, 0), 0, set()
    for i, part in enumerate(ids):
        want.add((10 + i, start, len(part), zlib.crc32(part.tobytes())))
        start += len(part)
    found = read_tokens(spark, path, with_ids=True)
    assert rows_of(found, "doc_id", "start", "n_tokens", "ids_crc32") == want
    assert all(r.ids == ids[r.doc_id - 10].tolist() for r in found.collect())


def test_packing_keeps_every_token_in_few_sequences(spark):
    rng = random.Random(8)
    texts = [None, "", *[sentence(rng, rng.randint(1, 900)) for _ in range(80)]]
    docs = docs_of(spark, texts, length=1)
    places = pack_documents(docs)
    rows = places.collect()
    ids = expected_ids(texts, 2)
    used = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
        part = ids[r.doc_id - 10][r.start:r.start + r.length]
        assert (len(part), zlib.crc32(part.tobytes())) == (r.length, r.ids_crc32)
        assert r.piece == 0 or r.length == 1024
    total = sum(map(len, ids))
    assert sum(used.values()) == total and max(used.values()) <= 1024
    assert len(used) <= -(-total // 1024) + 1
    sequences = {r.sequence_id: r.ids for r in packed_sequences(docs, places).collect()}
    assert {k: len(v) for k, v in sequences.items()} == used
    first = min(rows, key=lambda r: (r.doc_id, r.piece))
    assert sequences[first.sequence_id][first.offset:first.offset + first.length] == ids[0].tolist()


@pytest.mark.parametrize("parts", [2, 3, 5, 300])
def test_packing_search_comes_close_to_full_sequences(parts):
    """Pieces cut from full sequences, so that as many sequences would do."""
    rng = np.random.default_rng(parts)
    cuts = [np.sort(rng.choice(np.arange(1, 1024), parts - 1, replace=False)) for _ in range(150)]
    lengths = np.concatenate([np.diff(np.concatenate(([0], c, [1024]))) for c in cuts])
    bins = Bins(rng.permutation(lengths), 1024)
    squares = [int(((1024 - bins.free) ** 2).sum())]
    shift = bins._give_away
    bins._give_away = lambda source: (moved := shift(source), squares.append(int(((1024 - bins.free) ** 2).sum())))[0]
    bins.search()
    assert squares == sorted(squares)
    assert (np.bincount(bins.owner, bins.lengths, minlength=len(bins.free)) == 1024 - bins.free).all()
    assert 150 <= (bins.free < 1024).sum() <= 152


def test_repeated_passages_cover_shared_words(spark):
    rng = random.Random(9)
    shared, other = sentence(rng, 60), sentence(rng, 52)
    texts = [sentence(rng, 30) + " " + shared + " " + sentence(rng, 33), shared.upper(), sentence(rng, 300), None, "",
             sentence(rng, 20) + " " + other, other + ". " + sentence(rng, 70), " ".join(shared.split()[:30]) + " x"]
    docs = docs_of(spark, texts, key=1)
    found = {(r.doc_id, r.start, r.words): r.first_doc_id for r in repeated_passages(docs).collect()}
    assert {k for k in found if k[0] in (11, 15)} == {(11, 0, 60), (15, 20, 52)}
    assert {k[0] for k in found} == {10, 11, 15, 16} and len(found) == 4
    assert set(found.values()) == {10, 15}
    assert repeated_passages(docs.limit(0)).count() == 0


def test_passages_quoted_from_a_copied_text_are_whole(spark):
    """Every run of fifty words that has a second place, against all runs compared."""
    rng = random.Random(12)
    long_text, other = sentence(rng, 400).split(), sentence(rng, 300).split()
    texts = [" ".join(long_text), " ".join(long_text), " ".join(other), " ".join(other[40:190] + long_text[:49])]
    for n in range(50, 61):
        at = rng.randrange(60, 300)
        texts.append(" ".join([sentence(rng, 20), *long_text[at:at + n], sentence(rng, 25)]))
    # One match reaches further left and one further right, but neither has fifty words.
    texts += [" ".join([sentence(rng, 9), *other[200:245], sentence(rng, 9)]),
              " ".join([sentence(rng, 9), *other[205:251], sentence(rng, 9)])]
    places = {}
    for i, text in enumerate(texts):
        words = text.split()
        for k in range(len(words) - 49):
            places.setdefault(tuple(words[k:k + 50]), []).append((10 + i, k))
    want = {(i, w) for found in places.values() if len(found) > 1 for i, k in found for w in range(k, k + 50)}
    docs = docs_of(spark, texts)
    found = repeated_passages(docs.union(docs)).collect()
    assert {(r.doc_id, w) for r in found for w in range(r.start, r.start + r.words)} == want
    assert sorted(r.words for r in found if r.doc_id >= 14) == list(range(50, 61))
    # The same from many tasks, so that groups of equal suffixes lie across their borders.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert set(repeated_passages(docs).collect()) == set(found)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_sorted_suffixes_are_compared_alike_in_any_batches(monkeypatch):
    rng = random.Random(13)
    rows = sorted((rng.randrange(-40, 40), rng.randrange(2), rng.randrange(30), rng.randrange(99)) for _ in range(300))
    rows = sorted(rows + rows[:50])
    groups = {}
    for row in rows:
        groups.setdefault(row[0], set()).add(row)
    want = set()
    for key, group in groups.items():
        alike = len({g[1] for g in group}) == 1 and key not in (rows[0][0], rows[-1][0])
        if len(group) > 1 or not alike:
            want |= {(g[2], g[3] // 16, g[3] // 16 + g[3] % 16, min(g[2] for g in group), alike) for g in group}
    for at_once, size in ((1, 1), (7, 3), (50, 40), (10_000, 40)):
        monkeypatch.setattr(suffix_dedup, "AT_ONCE", at_once)
        batches = [pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows[i:i + size], strict=True)],
                                              suffix_dedup.SUFFIX) for i in range(0, len(rows), size)]
        found = [tuple(r.values()) for b in suffix_dedup._neighbours(iter(batches)) for r in b.to_pylist()]
        assert set(found) == want
    assert list(suffix_dedup._neighbours(iter([]))) == []


def test_fingerprints_follow_the_edit(spark):
    rng = random.Random(10)
    texts = [sentence(rng, rng.randint(5, 200)) for _ in range(40)] + [None, "", "é" * 9, "é" * 9]
    found = {r.doc_id - 10: r for r in compare_edited(docs_of(spark, texts, part=1, after=2).repartition(3)).collect()}
    assert len(found) == len(texts)
    for i, r in found.items():
        text, after = texts[i] or "", texts[(i + 1) % len(texts)] or ""
        edited = text[:len(text) - len(text) // 4] + after[:len(text) // 4]
        own, changed, next_ = fingerprint(text), fingerprint(edited), fingerprint(after)
        assert (r.n_chars, r.fingerprint, r.edited_fingerprint) == (len(text), text_of(own), text_of(changed))
        assert (r.near_edited, r.near_next) == (np.mean(own == changed), np.mean(own == next_))
    assert found[42].fingerprint == found[43].fingerprint and found[40].near_next == 1
    assert compare_edited(docs_of(spark, texts).limit(0)).count() == 0


def test_page_text_without_template_and_markup(spark):
    """Made-up pages of one host; every page repeats a box that no name gives away."""
    box = '<div class="q7"><p>Call us today</p></div>'
    pages = [(i, "https://a.example/x", f"<html><body><nav>Menu</nav>{box}<div><p>Own {i} text &amp; more<br>here</p>"
              f"<ul><li>one {i}<li>two {i}</ul></div><footer>end</footer>") for i in range(6)]
    pages += [(20, "https://b.example/", "<title>t</title><div>side</div><article><h1>A&nbsp;b</h1><p><b>c\n d<br><p>e<i>f</i>"
               "<div class=comments>no</div></article><p>after"), (21, None, None), (22, "", ""), (23, "x", "a < b")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("host", F.lit(1))
    found = {r.page_id: (r.text, r.n_chars) for r in extract_text(df).collect()}
    want = {i: f"Own {i} text & more here\n\none {i}\n\ntwo {i}" for i in range(6)} | {20: "A b\n\nc d\n\nef", 21: "", 22: "", 23: "a < b"}
    assert found == {i: (t, len(t)) for i, t in want.items()}
    assert extract_text(df.limit(0)).count() == 0


def test_boxes_in_declared_articles_go_and_copies_stay(spark):
    """Made-up pages; a box without a telling name stands in every article of a host."""
    box = '<div class="q7"><p>Call us today</p></div>'
    copy = "<div><h2>Copied</h2><div><p>first part of it</p></div><div><p>second part of it</p></div></div>"
    pages = [f"<main><h1>Own {i}</h1>{box}<div><p>Text of page {i} and more words</p><p>Same end</p></div></main>"
             for i in range(8)]
    pages += [f"<main>{copy}</main>"] * 8 + [f"<main><p>Read {i} times</p>{copy}{box}</main>" for i in range(8)]
    pages += ["<div><div role=main><div>plain words</div></div></div>"] * 8
    df = spark.createDataFrame([(i, "https://a.example/", p) for i, p in enumerate(pages)],
                               "page_id long, url string, html string")
    copied = "Copied\n\nfirst part of it\n\nsecond part of it"
    want = [f"Own {i}\n\nText of page {i} and more words\n\nSame end" for i in range(8)] + [copied] * 8
    want += [f"Read {i} times\n\n{copied}" for i in range(8)] + ["plain words"] * 8
    assert [r.text for r in extract_text(df).orderBy("page_id").collect()] == want


@pytest.mark.parametrize("html", [
    '<main class="col has-sidebar"><p>Body text</p></main>',
    '<article class="post category-social"><p>Body text</p></article>',
    '<div class="no-sidebar"><article><p>Body text</p></article></div>',
    '<article><section id="search"><p>Body text</p></section></article>',
    '<div class="widget"><main><p>Body text</p></main></div><div class="site-footer">Imprint</div>',
    '<main><p>Body text</p><div class="cookie-banner">OK?</div><div id="comments"><article class="comment">Nice</article></div></main>'])
def test_names_that_mention_a_menu_keep_their_article(html):
    assert Page(set()).read(html).text() == "Body text"


def test_many_unclosed_elements():
    assert Page(set()).read("<div>a" * 50_000).text() == "\n\n".join("a" * 50_000)
