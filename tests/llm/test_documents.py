"""Text operators against plain restatements, on small rows made up for the tests."""

from __future__ import annotations

import collections
import os
import re
from itertools import combinations

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from marketframes.llm import (jaccard_join, language_id, license_scan, packing, quality_rules, surrogates, word_bpe)

WORDS = [f"{a}{b}" for a in ("ra", "lo", "mi", "te", "su", "ka") for b in ("n", "pe", "vo", "st", "", "dri")]
ODD = [None, "", " \n\t", "one", "One two", "!" * 300, "é è" * 5, "x<|endoftext|>y don't DON'T 12 \u0130I \u03a3"]


def prose(seed: int, size: int) -> list[str]:
    return list(np.random.RandomState(seed).choice(WORDS, size))


def changed(words: list[str], *places: int) -> str:
    return " ".join("zz" if i in places else w for i, w in enumerate(words))


def documents(spark, texts):
    rows = [(i, text, "en" if i % 3 else None, f"host{i % 2}", "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, row string")


def test_linked_groups_equal_brute_force(spark):
    base, other = prose(1, 120), prose(2, 60)
    texts = [*ODD, " ".join(base), " ".join(base).upper(), " ".join(base), changed(base, 3), changed(base, 3, 60),
             changed(base, 3, 60, 90), changed(base, 10, 40, 80, 110), " ".join(other), changed(other, 30), "one"]
    folded = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate({c: c + 32 for c in range(65, 91)})) for t in texts]
    sets = [{tuple(w[i:i + 3]) for i in range(max(len(w) - 2, min(len(w), 1)))} for w in folded]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    linked = jaccard_join.link_documents(documents(spark, texts), width=3, percent=90).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in linked} == {
        i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_one_of_each_group_stays_also_among_repeated_rows(spark):
    base = prose(3, 80)
    docs = documents(spark, [" ".join(base), changed(base, 5), " ".join(prose(4, 80)), None])
    kept = jaccard_join.keep_one_per_group(docs.union(docs.where("doc_id = 0")))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]


def test_packed_pieces_hold_every_token_once(spark):
    texts = [*ODD, " ".join(prose(5, 3000)), *(" ".join(prose(i, i * 7)) for i in range(40))]
    docs = documents(spark, texts)
    limits = packing.Limits(tokens=256, segments=5, loss_tokens=200)
    pieces = packing.pack_examples(docs, F.col("doc_id"), F.col("text"), F.col("source"), limits).collect()
    model = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    sequences = collections.defaultdict(list)
    by_doc = collections.defaultdict(bytes)
    for piece in sorted(pieces, key=lambda p: (p.key, p.start)):
        assert piece.start == len(by_doc[piece.key]) // 4 and piece.length == len(piece.token_ids) // 4
        by_doc[piece.key] += piece.token_ids
        sequences[piece.sequence_id].append(piece)
    for i, text in enumerate(texts):
        ids = [x for t in (f"host{i % 2}", text or "") for x in model.encode(t, add_special_tokens=False).ids]
        assert np.frombuffer(by_doc[i], "<u4").tolist() == [*ids, 0]
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0, *(p.length for p in own[:-1])]).tolist()
        filled = sum(p.length for p in own)
        assert filled <= 256 and filled & (filled - 1) == 0
        assert len(own) <= 5 and sum(p.loss_tokens for p in own) <= 200


def test_training_sequences_hold_their_tokens(spark):
    texts = [*ODD, " ".join(prose(8, 1500))]
    pieces = corpus_pipeline.training_sequences(spark, documents(spark, texts), "").collect()
    model = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.token_ids for p in own), "<u4").tolist()
        assert ids == [*model.encode(text or "", add_special_tokens=False).ids, 0]


def test_word_pieces_equal_the_tokenizer_library(spark):
    texts = [*ODD, "ab" * 400, "a\x1cb\u200bc <|startoftext|>", " ".join(prose(6, 200))]
    model = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = (documents(spark, texts).select("doc_id", word_bpe.encode_words()("text").alias("ids"))
            .select("doc_id", "ids", word_bpe.decode_words()("ids").alias("decoded")).collect())
    at_once = documents(spark, texts).select("doc_id", word_bpe.recode_words()("text").alias("coded"))
    assert sorted(at_once.select("doc_id", "coded.*").collect()) == sorted(rows)
    for row in rows:
        ids = model.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids and row.decoded == model.decode(ids, skip_special_tokens=False)


def test_quality_counts_and_verdicts(spark):
    good = [" ".join(w.capitalize() + "." if i % 9 == 0 else w for i, w in enumerate(prose(s, 300))) for s in range(30)]
    good = [re.sub(r"(\S+\. )", r"\1\n", text) for text in good]
    bad = [" ".join(w + "###" for w in prose(s, 200)) for s in range(40, 45)]
    docs = documents(spark, [*ODD, *good, *bad])
    kept = {r.doc_id for r in quality_rules.keep_good(docs).collect()}
    assert kept == set(range(len(ODD), len(ODD) + len(good)))
    one = spark.createDataFrame([("a b c d\n\n a\nx\nx\na b c é#|",)], "text string")
    counts = one.select(quality_rules.text_counts("text").alias("c")).first().c
    assert (counts.n_words, counts.word_chars, counts.n_symbols, counts.n_dup_lines, counts.n_repeat_words) == (
        11, 13, 2, 1, 6)


def test_language_evidence_is_combined(spark):
    import random
    draw = random.Random(7)
    letters = {"en": "the and thing with that", "de": "der die und nicht schön", "fr": "le la les être avec", "es": "el que señor una para"}
    rows = [(" ".join(draw.choices(words.split(), k=40)), lang, f"www.site{i % 3}.{lang}")
            for lang, words in letters.items() for i in range(20)]
    rows += [("der die und nicht schön und die", "en", "www.site1.en"), (None, "en", "a.en"), ("12 34", "en", "a.en"), ("", None, None)]
    docs = spark.createDataFrame(rows, "text string, markup string, host string")
    found = language_id.identify_languages(docs, F.col("text"), F.col("markup"), F.col("host")).collect()
    assert found[0].asDict().keys() == {"text", "markup", "host", "language", "language_probability"}
    got = {(r.text, r.markup): r.language for r in found}
    assert all(got[text, lang] == lang for text, lang, _ in rows[:80])
    assert got[None, "en"] == got["12 34", "en"] == got["", None] == "und"


def test_pages_get_languages_from_markup_host_and_text(spark, tmp_path):
    words = {"en": "the and thing with that", "de": "der die und nicht sch&ouml;n", "fr": "le la les &ecirc;tre avec"}
    rows = [(f"https://me@www.site{i}.example.{lang}:80/a?b", f"<!DOCTYPE html><HTML class=x lang='{lang}-XX'><script>var the = "
             f"'<p>and';</script><body><!-- the > and --><p>{' '.join([text] * 9)}</p></body></html>", lang)
            for lang, text in words.items() for i in range(9)]
    # without letters to see, or nothing at all
    rows += [("http://a.example.com/", "<html lang=en><style>the and thing</style><p>12</p>", "und"), (None, None, "und")]
    # only the host's country and the declared language tell
    rows += [("http://x.example.de.:80", "<html lang=de><p>xq</p>", "de")]
    pages = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "page_id bigint, url string, html string, is string")
    pages.drop("is").write.parquet(str(tmp_path / "pages.parquet"))
    found = language_id.page_languages_job(spark, str(tmp_path)).collect()
    assert {r.page_id: r.language for r in found} == {i: row[2] for i, row in enumerate(rows)}
    assert all(r.kept == (r.language != "und") for r in found)
    seen = pages.select(language_id.visible_text("html").alias("text")).where("text LIKE '%sch%'").first().text
    assert seen.split() == "der die und nicht schön".split() * 9


def test_license_places_and_loose_notices(spark):
    texts = [*ODD, "Under the MIT License. under the mit license", "Licensed under the very Apache License, Version 2.0",
             "the mit license under", "cc by nc"]
    found = {r.doc_id: r for r in license_scan.scan_licenses(documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    first = found[len(ODD)]
    assert (first.n_words, first.n_base, first.first_word, first.last_word, first.base_labels) == (8, 2, 0, 4, "mit")
    assert (found[len(ODD) + 1].labels, found[len(ODD) + 1].base_labels) == ("apache-2", "apache-2")
    assert found[len(ODD) + 2].n_base == 0 and found[len(ODD) + 3].base_labels == "cc-by-nc"
    assert found[0].n_words == 0 and found[0].first_word is None and found[0].labels == ""


def test_surrogates_keep_form_and_identity(spark):
    texts = [*ODD, "Mail ann.7@mail.example.com or ANN.7@MAIL.EXAMPLE.COM, +1 (974) 555-3436 97.51.17.173.",
             "ann.7@mail.example.com 4111 1111 1111 1111 Mrs. Anna Smith version 3.0"]
    docs = documents(spark, texts)
    out = surrogates.replace_personal_data(docs)
    assert out.columns == docs.columns
    new = {r.doc_id: r.text for r in out.collect()}
    assert [new[i] for i in range(len(ODD))] == ODD
    first, second = new[len(ODD)], new[len(ODD) + 1]
    for secret in ("mail.example.com", "ann.7", "3436", "97.51.17.173", "4111 1111", "Anna", "Smith"):
        assert secret.lower() not in (first + second).lower()
    mails = re.findall(r"\S+@\S+\.example", (first + " " + second).lower())
    assert len(mails) == 3 and len(set(mails)) == 1
    digits = [int(x) for x in re.search(r"\d{4} \d{4} \d{4} \d{4}", second).group().replace(" ", "")]
    assert sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert "Mrs. " in second and second.endswith("version 3.0")


def test_whole_titled_names_are_replaced(spark):
    names = {"Mrs. Anna Maria Smith": "Mrs. W W W", "Mr McDonald": "Mr W", "Mr O'Neill": "Mr W", "Mr. J. R. Tolk": "Mr. I. I. W",
             "Ms Ann-Marie Smith-Jones": "Ms W-W W-W", "Señora de la Cruz": "Señora de la W", "Herr Dr. Groß": "Herr Dr. W",
             "Madame d’Arc": "Madame W", "Госпожа Анна Петрова": "Госпожа W W", "Herr Dr": "Herr W", "Mr X": "Mr W"}
    # names made up for the test
    texts = [f"so {name} came, {name}'s hat too" for name in names]
    texts += ["Mr Smith Mrs Jones",
              *(f"Mr {a}{b}{c}" for a in "BCDFGHJKLMNPRSTV" for b in "aeiouäöüáéíóú" for c in prose(1, 24))]
    new = {r.doc_id: r.text for r in surrogates.replace_personal_data(documents(spark, texts)).collect()}
    for i, (name, form) in enumerate(names.items()):
        form = re.escape(form).replace("W", r"[^\W\d_]{4,}").replace("I", r"[^\W\d_]")
        assert re.fullmatch(rf"so ({form}) came, \1's hat too", new[i]), (name, new[i])
        assert not set(re.findall(r"\w{4,}", name.split(" ", 1)[1])) & set(re.findall(r"\w+", new[i]))
    assert re.fullmatch(r"Mr \w+ Mrs \w+", new[len(names)]) and "Smith" not in new[len(names)]
    many = range(len(names) + 1, len(texts))
    assert len({new[i] for i in many}) == len({texts[i] for i in many}) > 4096


def test_secrets_without_digits_are_replaced(spark):
    # keys made up for the test
    keys = ["AKIA" + "QWERTYUI" * 2, "ghp_" + "abcDEF" * 6, "sk-" + "abcdE" * 5, "abcdef" * 6, "ABCDEF" * 6]
    new = {r.doc_id: r.text for r in surrogates.replace_personal_data(
        documents(spark, [f"the key {key} is old" for key in keys])).collect()}
    for i, key in enumerate(keys):
        assert key not in new[i] and re.fullmatch(r"the key \S+ is old", new[i])


@pytest.mark.parametrize("operator", [jaccard_join.keep_one_per_group, quality_rules.keep_good,
                                      language_id.keep_known_languages, surrogates.replace_personal_data])
def test_empty_tables_stay_empty(spark, operator):
    assert operator(documents(spark, ["x"]).limit(0)).isEmpty()


def test_short_forms_never_run_out_of_surrogates(spark):
    values = [f"{i}@2.{end}" for i in range(100) for end in ("com", "net")]
    values += [f"+49 {i} {j}" for i in range(10, 40) for j in range(10, 100)]  # made-up numbers
    shown = surrogates.distinct_surrogates(spark.createDataFrame([(v,) for v in values], "value string"), "key").collect()
    assert len({r.surrogate for r in shown} - set(values)) == len(values) == len(shown)


def test_all_spellings_of_one_identity_share_a_surrogate(spark):
    # people and numbers made up for the test
    texts = ["Mrs. Anna Smith came. Mrs Anna Smith and Mrs. Smith left; Smith's hat, Smithers and Anna2 stay. SMITH7",
             "Mr. Smith met Mr. O'Neill, and O'Neill met Smith", "Smith without a title stays",
             "+1 (974) 555-3436, 974-555-3436, +1.974.555.3436, +19745553436, +49 30 12 345, +4930 12345",
             "4111 1111 1111 1111 or 4111111111111111 or 4111-1111-1111-1111", "Mr. A. Stone, Mr. B. Stone"]
    new = [r.text for r in surrogates.replace_personal_data(documents(spark, texts)).orderBy("doc_id").collect()]
    anna, smith = re.match(r"Mrs\. (\w+) (\w+) came", new[0]).groups()
    assert new[0] == texts[0].replace("Mrs. Anna", f"Mrs. {anna}").replace("Mrs Anna", f"Mrs {anna}").replace(
        "Smithers", "#").replace("Smith", smith).replace("#", "Smithers")
    neill = re.search(r"Mr\. (\w+),", new[1]).group(1)
    assert new[1] == f"Mr. {smith} met Mr. {neill}, and {neill} met {smith}" and new[2] == texts[2]
    phones = [re.sub(r"\D", "", x) for x in new[3].split(", ")]
    assert len({x[-10:] for x in phones[:4]}) == 1 and phones[4] == phones[5] and phones[0][-10:] != "9745553436"
    assert re.sub(r"\d", "0", new[3]) == re.sub(r"\d", "0", texts[3])
    assert len({re.sub(r"\D", "", x) for x in new[4].split(" or ")}) == 1 and new[4] != texts[4]
    one, other = re.findall(r"Mr\. (\w)\. \w+", new[5])
    assert one != other


def test_long_texts_and_numbers_that_are_no_cards(spark):
    texts = ["x@" + "a." * 20_000, "Mr " + "Anna " * 20_000, "order 9807915762804490 stays", "card 4111 1111 1111 1111 goes"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    new = {r.doc_id: r.text for r in surrogates.replace_personal_data(rows).collect()}
    assert new[0] == texts[0] and new[2] == texts[2]
    assert new[1].startswith("Mr ") and not new[1].startswith("Mr Anna") and re.fullmatch("card [0-9 ]{19} goes", new[3]) and new[3] != texts[3]
