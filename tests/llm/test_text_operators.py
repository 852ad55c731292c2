"""Language, scoring, token, page and mixing operators on small made-up rows."""

import itertools
import math
import os
import re
from collections import Counter

import numpy as np
from pyspark import SparkContext
from pyspark.sql import functions as F

import corpus_pipeline
from tickerflow.llm import decontamination, html_content, language_mixture, language_model, line_dedup, source_mix, token_counts
from tickerflow.llm.tables import read

SF = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
DOCS = "doc_id long, text string, lang string, source string"


def test_languages_of_held_out_documents(spark):
    found = language_mixture.document_languages(spark, SF).join(read(spark, SF, "documents"), "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_mixed_and_letterless_texts(spark):
    docs = read(spark, SF, "documents")
    one, two = (" ".join(r.text for r in docs.where(F.col("lang") == lang).orderBy("doc_id").limit(15).collect()) for lang in ("en", "de"))
    rows = [(1, None), (2, ""), (3, "12 !"), (4, one[:3000] + " " + two[:2000])]
    got = {r.doc_id: r for r in language_mixture.identify_languages(spark.createDataFrame(rows, "doc_id long, text string"), docs).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and got[1].score == 0
    assert got[4].lang_pred == "en" and 0.5 < got[4].score < 0.7 and abs(got[4].proportions["de"] - 0.4) < 0.1


def test_plain_scores_are_exact(spark):
    docs = [(1, "the cat The"), (2, None), (3, "a\tcat"), (None, "cat")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    counts = Counter(w for _, t in docs[:2] for w in [*(t or "").lower().split(), "\n"])
    total, types = sum(counts.values()), len(counts)
    for r in language_model.score_texts(frame, frame.where("doc_id < 3").select("text")).collect():
        words = [*(dict(docs)[r.doc_id] or "").lower().split(), "\n"]
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in words))
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
    assert language_model.score_texts(frame, frame.limit(0).select("text")).agg(F.max("n_known")).first()[0] == 0


def test_model_predicts_held_out_texts_better_than_single_words(spark):
    sums = language_model.language_model_scores(spark, SF).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert sums[0] > sums[1]


def test_model_tells_rare_words_of_a_large_table_from_unknown_ones(spark):
    common = spark.range(9000).select(F.repeat(F.lit("a b "), 1000).alias("text"))
    rare = spark.createDataFrame([("rare",)] * 4, "text string")
    docs = spark.createDataFrame([(1, "rare"), (2, "unknown")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in language_model.score_texts(docs, common.union(rare)).collect()}
    assert scores[1] > scores[2] + 0.2


def test_model_knows_pairs_of_rare_words_of_a_large_table(spark):
    common = spark.range(1500).select(F.repeat(F.lit("a b "), 1000).alias("text"))
    docs = spark.createDataFrame([(1, "one rare pair"), (2, "one pair rare")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in language_model.score_texts(docs, common.union(docs.where("doc_id = 1").select("text"))).collect()}
    assert scores[1] > scores[2] + 1


def test_model_of_many_chunks_and_blocks_never_passes_through_one_process(spark, monkeypatch):
    def scores():
        return {r.doc_id: (r.n_tokens, r.n_known, r.base_score, r.score) for r in language_model.language_model_scores(spark, SF).collect()}

    def refuse(*_):
        raise AssertionError("the filter grows with the texts")

    monkeypatch.setattr(SparkContext, "broadcast", refuse)
    whole = scores()
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 2**14)
    monkeypatch.setattr(language_model, "BLOCK_TEXT_BYTES", 2**15)
    parts = scores()
    assert parts.keys() == whole.keys()
    # Only the filter's rare false hits may differ.
    assert all(parts[i][:2] == whole[i][:2] and math.isclose(parts[i][2], whole[i][2]) and math.isclose(parts[i][3], whole[i][3], rel_tol=0.02) for i in whole)


def test_filter_of_many_blocks_holds_every_count(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BITS", 2**12)
    grams = language_model.mix(np.arange(1, 3001, dtype=np.uint64))
    top = np.arange(3000) % 4
    rows = list(zip(grams.view(np.int64).tolist(), top.tolist(), strict=True))
    held = language_model.build_filter(spark.createDataFrame(rows, "gram long, top int"))
    assert len(held.blocks) == held.size > 10
    asked = np.concatenate((grams, language_model.mix(grams)))
    order = np.argsort(asked)
    got = np.empty(len(asked))
    got[order] = language_model.counts_of_steps(held.steps(asked[order])[0])
    assert (got[:3000] >= 2 ** (top / 2) - 1e-9).all() and (got[:3000] > 2 ** (top / 2) + 1e-9).mean() < 0.05 and (got[3000:] > 0).mean() < 0.05


def test_texts_with_ids_of_their_own_are_joined_once_to_drop_near_duplicates(spark):
    left = corpus_pipeline.one_of_each_group(spark, read(spark, SF, "documents"), SF)
    assert left._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def test_repeated_ids_leave_one_of_identical_rows_and_no_group_that_was_dropped(spark):
    a, b = ("one two three four five six seven", "eight nine ten eleven twelve thirteen")
    rows = [(1, a), (2, a), (2, b), (3, b), (3, b), (4, "another text"), (4, "a second text"), (4, "another text"), (None, a), (None, a)]
    left = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), SF).collect()
    assert Counter(map(tuple, left)) == Counter([(1, a), (4, "another text"), (4, "a second text"), (None, a), (None, a)])


def test_trie_finds_the_best_segmentation():
    scores = {b"a": -3.0, b"b": -3.0, b"ab": -4.0, b"aba": -4.5, b"ba": -5.0, b"c": -1.0}
    words = [bytes(w) for n in range(1, 6) for w in itertools.product(b"abc", repeat=n)]

    def brute(word):
        if not word:
            return (0.0, 0)
        parts = [(scores[word[:k]], brute(word[k:])) for k in range(1, len(word) + 1) if word[:k] in scores]
        return max((s + rest[0], rest[1] - 1) for s, rest in parts)

    assert token_counts.trie_counts(words, scores, 3) == [-brute(w)[1] for w in words]


def test_token_counts_of_odd_texts(spark):
    ranks = {bytes([b]): b for b in range(256)}
    got = token_counts.count_tokens(spark.createDataFrame([(1, None), (2, ""), (3, "é a\n"), (3, "é a\n")], "doc_id long, text string"), ranks).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in got) == [(1, 0), (2, 0), (3, 5), (3, 5)]


def test_page_text_without_its_frame():
    long = "A sentence of the article with words enough to look like prose, as articles mostly have them. "
    own, within = html_content.potentials({})
    page = f"""<html><head><title>T</title><script>"</p>"</script></head><body><nav><a href=x>Home</a></nav><div class="cookie-notice"><p>{long}</p></div>
      <article><header><h1>Head &amp; line</h1></header><p><b>One.<br><p>Two  {long}<ul><li>item</ul><form>mail</form><aside><p>{long}</p></aside>
      <div class="comments"><p>{long}</p></div></article><footer>foot</footer><!-- cut"""
    assert html_content.main_text(page, own, within) == f"Head & line\nOne.\nTwo {long.strip()}\nitem"
    assert html_content.main_text(None, own, within) == html_content.main_text("<p", own, within) == ""


def test_formulas_and_fallback_texts_belong_to_the_article():
    page = """<article><p>Here <math><mi>E</mi><mo>=</mo><mi>m</mi></math> holds, see <object data="x.svg">a drawing</object>.</article>"""
    assert html_content.main_text(page, *html_content.potentials({})) == "Here E=m holds, see a drawing."


def test_page_texts_match_the_marked_article(spark):
    def article(html):
        inside = re.search(r"<article>(.*?)(?:</article>|\Z)", html, re.S)[1]
        parts = (re.sub(r"<[^>]*(?:>|\Z)", " ", part) for part in re.split(r"</?(?:p|h1)>", inside))
        return "\n".join(text for part in parts if (text := " ".join(html_content.unescape(part).split())))

    want = {r.page_id: article(r.html) for r in read(spark, SF, "pages").collect()}
    assert {r.page_id: r.text for r in html_content.page_texts(spark, SF).collect()} == want


def test_reworked_benchmark_items_are_found(spark):
    item = [f"w{i}" for i in range(30)]
    reworked = [w if i % 7 else "new" for i, w in enumerate(item) if i != 11]
    filler = [f"f{i}" for i in range(80)]
    docs = [(1, " ".join(filler + reworked + filler)), (2, " ".join(filler)), (3, None), (4, ""), (5, " ".join(item).upper())]
    items = spark.createDataFrame([(9, " ".join(item)), (8, None), (7, "two words")], "item_id long, text string")
    got = decontamination.benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, 9), (5, 9)}
    first = next(r for r in got if r.doc_id == 1)
    assert docs[0][1][first.start_byte : first.end_byte].split()[0] == "w1" and 0.5 <= first.score < 1


def test_short_benchmark_items_need_more_than_a_common_phrase(spark):
    docs = [(1, "tell me what is the time now"), (2, "a quiz: who wrote the old song, again"), (3, "what is the best way to cook rice")]
    items = [(1, "What is the capital of France?"), (2, "Who wrote the old song?")]
    got = decontamination.benchmark_passages(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert [(r.doc_id, r.item_id) for r in got.collect()] == [(2, 2)]


def test_boilerplate_lines_stay_in_one_document(spark):
    rows = [(i, f"own line {i}\nshared\n\nfew", None, f"s{i}") for i in range(12)] + [(20, "few", None, "s1"), (21, None, None, "s2"), (None, "shared", None, None)]
    rows = [(i, t.replace("few", "few" if i and i < 5 else "rare"), lang, s) if t else (i, t, lang, s) for i, t, lang, s in rows]
    got = {r.doc.doc_id: r for r in line_dedup.remove_boilerplate(spark.createDataFrame(rows, DOCS).withColumn("lines", F.lit(1)), min_sites=10).collect()}
    assert "shared" in got[0].doc.text and all("shared" not in got[i].doc.text for i in range(1, 12))
    assert all(f"own line {i}\n" in got[i].doc.text for i in range(12)) and "few" in got[2].doc.text
    assert got[21].doc.text is None and got[None].doc.text == "shared" and got[3].doc.lines == 1


def test_mix_meets_targets_and_limits(spark):
    rows = [(i, "w " * (1 + i % 9), None, ("a", "b", "c", None)[min(3, i % 8)]) for i in range(4000)] + [(9000, None, None, "d"), (9001, "", None, "a")]
    mix = source_mix.mix_sources(spark.createDataFrame(rows, DOCS).withColumn("size", F.lit("x")))
    by_source = mix.groupBy("doc.source").agg(
        F.sum("size").alias("size"), F.max("source_size").alias("source_size"), F.max("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken"))
    total = sum(len((r[1] or "").split()) for r in rows)
    found = by_source.collect()
    assert math.isclose(sum(r.target for r in found), 1.5 * total)
    for r in found:
        assert r.size == r.source_size and r.target <= 2 * r.size + 1e-6 and abs(r.taken - r.target) <= 20
    assert mix.agg(F.max("copies")).first()[0] == 2
    again = source_mix.mix_sources(spark.createDataFrame(rows[::-1], DOCS).withColumn("size", F.lit("x")))
    assert mix.exceptAll(again).count() == 0


def test_unlabelled_texts_with_letters_stay(spark):
    rows = [(1, "some words", None, "a"), (2, None, None, "a"), (3, "12 !", None, "a"), (4, "é", None, "a"), (None, None, None, "a")]
    for docs in (rows, [*rows, (5, "34", "en", "a")]):
        left = corpus_pipeline.recognised_language(spark, spark.createDataFrame(docs, DOCS), SF)
        assert {r.doc_id for r in left.collect()} == {1, 4, None}


def test_pipeline_keeps_columns_and_takes_empty_tables(spark):
    docs = read(spark, SF, "documents")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES, 1):
        assert stage(spark, docs.limit(0), SF).count() == 0
        result = stage(spark, docs, SF)
        assert number == len(corpus_pipeline.STAGES) or result.columns == docs.columns
        assert 0 < result.count() <= docs.count()


def test_scores_follow_from_the_exact_counts(spark):
    docs = read(spark, SF, "documents").select("doc_id", "text")
    texts = {r.doc_id: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), r.text or "")), " "] for r in docs.collect()}
    learned = [words for i, words in texts.items() if i % 3]
    single = Counter(w for words in learned for w in words)
    # The first word of a text follows the end of another one.
    double = Counter((a, b) for words in learned for a, b in zip([" ", *words], words, strict=False))
    total, types = sum(single.values()), len(single)

    def rounded(n):
        return 2 ** (math.floor(math.log2(n) * 2 + 1e-9) / 2) if n else 0.0

    unit = (total + types) / sum(map(rounded, single.values())) / (total + types + 1)

    def probability(a, b):
        before, after = rounded(single[a]), min(rounded(double[a, b]), rounded(single[a]))
        return 0.9 * (rounded(single[b]) * unit or 1 / (total + types + 1)) + 0.1 * (after / (before * math.sqrt(2)) if before else 0)

    got = {r.doc_id: r.score for r in language_model.score_texts(docs, docs.where("doc_id % 3 <> 0").select("text")).collect()}
    off = [abs(got[i] - sum(math.log10(probability(a, b)) for a, b in zip([" ", *w], w, strict=False))) / len(w) for i, w in texts.items()]
    # A filter takes a few n-grams for others, so a score may be a little higher than exact counts have it.
    assert np.median(off) < 1e-3 and np.mean(off) < 0.01 and max(off) < 0.5


def test_pipeline_stages_with_known_answers(spark):
    docs = read(spark, SF, "documents").where("doc_id < 300").select("doc_id", "text", "lang", "source").withColumn("copies", F.lit("x"))
    dice = np.random.default_rng(1)
    noise = " ".join("".join(dice.choice(list("qxzjvkwy"), 7)) for _ in range(60))  # made up: no language has such words
    odd = spark.createDataFrame([(1001, noise, None, "a", "x"), (1002, "1 2 3", "en", "a", "x")], docs.schema)
    left = corpus_pipeline.recognised_language(spark, docs.union(odd).withColumn("unknown", F.lit(1)), SF)
    assert {r.doc_id for r in left.collect()} == {r.doc_id for r in docs.collect() if re.search(r"[^\W\d_]", r.text or "")}
    words = [f"w{i}" for i in range(60)]
    copies = [(1, " ".join(words)), (2, " ".join([*words[:-1], "new"])), (3, "quite another text than that of the others"), (3, "quite another text than that of the others"), (None, "lost")]
    frame = spark.createDataFrame([(i, t, None, "a", "x") for i, t in copies], docs.schema)
    assert sorted(str(r.doc_id) for r in corpus_pipeline.one_of_each_group(spark, frame, SF).collect()) == ["1", "3", "None"]
    item = read(spark, SF, "benchmark").where("length(text) > 60").first().text
    leaks = spark.createDataFrame([(1, f"before that {item} and after", None, "a", "x"), (2, "a clean text about nothing", None, "a", "x")], docs.schema)
    assert [r.doc_id for r in corpus_pipeline.without_benchmarks(spark, leaks, SF).collect()] == [2]
    mixed = corpus_pipeline.mixed_by_source(spark, docs, SF)
    assert mixed.columns == docs.columns and 0 < mixed.count() <= docs.count() and mixed.agg(F.max("copies")).first()[0] == 2


def test_benchmark_items_with_a_third_of_their_words_changed(spark):
    dice = np.random.default_rng(6)
    items = [(r.item_id, r.text) for r in read(spark, SF, "benchmark").where("text is not null").collect()]
    words = [w for r in read(spark, SF, "documents").limit(200).collect() for w in (r.text or "").split()]
    docs = []
    for number, (_, text) in enumerate(items):
        changed = [w if dice.random() > 0.3 else str(dice.choice(words)) for w in text.split()]
        docs.append((number, " ".join([*dice.choice(words, 40), *changed, *dice.choice(words, 40)])))
    docs += [(10_000 + i, " ".join(dice.choice(words, 300))) for i in range(100)]
    got = decontamination.benchmark_passages(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    found = {(r.doc_id, r.item_id) for r in got.select("doc_id", "item_id").collect()}
    assert sum((number, item) in found for number, (item, _) in enumerate(items)) >= 0.9 * len(items)
    assert all(doc < 10_000 for doc, _ in found)


def test_compound_names_do_not_decide_what_belongs_to_the_article():
    long = "A sentence that is long enough to count as running text, with a comma, and then some more words."
    page = f'<article><p class="market-share">{long}</p><div class="ad">Buy</div><section class="form-factor"><p>{long}</p></section></article><div class="ad">No</div>'
    assert html_content.main_text(page, *html_content.potentials({})) == f"{long}\n{long}"


def test_pages_without_an_article_element():
    long = "A sentence that is long enough to count as running text, with a comma, and then some more words."
    menu = '<ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul>'
    page = f'<body><nav>{menu}</nav><div id="content"><h1>Title</h1><p>{long}</p><p>{long}</p></div><div class="sidebar"><p>{long}</p></div><footer>Imprint</footer></body>'
    assert html_content.main_text(page, *html_content.potentials({})) == f"Title\n{long}\n{long}"
