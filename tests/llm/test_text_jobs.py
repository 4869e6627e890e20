"""Language, near-duplicates, secrets, benchmark questions and toxicity on small invented rows."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from stationflow.llm import decontamination, language, secret_scan, simhash, toxicity

DOCS = "doc_id long, text string, lang string, score double, fingerprint string, component_id long, spans string, text_hash long, fp long, words string, share long"


def documents(spark, rows):
    """Documents with extra columns named like those the operators return."""
    return spark.createDataFrame([(i, t, lang, 0.5, "x", 9, "y", 1, 2, "z", 3) for i, t, lang in rows], DOCS)


def sentences(words: str, n: int, seed: int) -> list[str]:
    rng, known = random.Random(seed), words.split()
    return [" ".join(rng.choices(known, k=12)) for _ in range(n)]


def test_languages_are_learned_and_strangers_rejected(spark):
    english = sentences("the weather station reports wind and rain every morning with great care", 60, 1)
    german = sentences("die wetterstation meldet jeden morgen wind und regen mit grosser sorgfalt", 60, 2)
    docs = documents(spark, [(i, t, lang) for i, (t, lang) in enumerate([(t, "en") for t in english] + [(t, "de") for t in german])])
    model = language.train_language_model(docs)
    asked = documents(spark, [(1, "the wind reports rain", None), (2, "Regen und Wind", None), (3, None, None), (4, "", None),
                              (5, "123 ½²① !!", None), (6, "Жук щука", None), (7, "the rain " * 400_000, None)])
    found = {r["doc_id"]: r["p"] for r in asked.select("doc_id", language.predicted_language(model, F.col("text")).alias("p")).collect()}
    assert [found[i]["lang_pred"] for i in (1, 2, 3, 4, 5, 7)] == ["en", "de", "und", "und", "und", "en"]
    assert found[1]["accepted"] and not found[3]["accepted"] and not found[6]["accepted"]
    nothing = language.train_language_model(docs.limit(0))
    assert nothing.languages == ["und"]


def slow_fingerprint(text: str | None, n: int) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_fingerprints_match_their_definition():
    for text in (None, "", "  \n", "One", "one TWO", "A b c", "Ä b c d   e", "x y z " * 50, "a b c d e f g a b c"):
        assert simhash.fingerprint_of(text.encode() if text is not None else None, 3) == slow_fingerprint(text, 3)


def test_links_connect_exactly_what_is_close(spark, monkeypatch):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(40)}
    for v in list(values)[:20]:
        for _ in range(12):
            values.add(v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    values = np.array(sorted(values), np.uint64)
    df = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fp long")
    for bits in (0, 1, 2):
        roots = {int(v): int(v) for v in values}
        for a in values:
            for b in values[np.bitwise_count(values ^ a) <= bits]:
                low, high = sorted((roots[int(a)], roots[int(b)]))
                roots = {k: low if r == high else r for k, r in roots.items()}
        groups = len(set(roots.values()))
        for paired in (1, 1000):  # all groups through neighbours, all through pairs
            monkeypatch.setattr(simhash, "PAIRED_GROUP", paired)
            links = simhash.fingerprint_links(df, bits).collect()
            assert all(((a ^ b) & (2**64 - 1)).bit_count() <= bits for a, b in links)
            found = {int(v): int(v) for v in values.view(np.int64)}
            for a, b in links:
                low, high = sorted((found[a], found[b]))
                found = {k: low if r == high else r for k, r in found.items()}
            assert len(set(found.values())) == groups


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"w{i}" for i in range(300))
    docs = documents(spark, [(4, long, "a"), (3, long, "b"), (3, long, "b"), (7, "other text here", "c"), (8, None, "d"), (9, "", "e")])
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [3, 7, 8]
    assert simhash.keep_one_per_group(docs.limit(0)).count() == 0


def test_secrets_and_linked_candidates(spark):
    # Invented credentials.
    texts = ["user: anna password=Abc123 end", "password=Abc123 alone", None, "", "é\U0001f600 token: abcdefabcdef0123 x",
             'token= "password: abcdefghijklmno', "AKIA" + "A" * 14 + " AKIAB", "f" * 15 + " " + "0" * 16]
    docs = documents(spark, [(i, t, "en") for i, t in enumerate(texts)] + [(0, texts[0], "en")])
    found = secret_scan.find_secrets(docs)
    spans = {r["doc_id"]: [(secret_scan.KINDS[s["rank"]], s["start"], s["end"]) for s in r["spans"]] for r in found.collect()}
    assert found.count() == len(texts) + 1
    assert spans == {0: [("account", 0, 10), ("short", 11, 26)], 1: [], 2: [], 3: [], 4: [("assign", 3, 26), ("hex", 10, 26)], 5: [],
                     6: [("access", 0, 18)], 7: [("hex", 16, 32)]}
    masked = {r["doc_id"]: r["text"] for r in secret_scan.mask_secrets(docs).collect()}
    assert masked[0] == "[SECRET] [SECRET] end" and masked[1] == texts[1] and masked[4] == "é\U0001f600 [SECRET] x" and masked[2] is None
    assert secret_scan.mask_secrets(docs).columns == docs.columns


def test_secret_half_of_an_access_key_pair(spark):
    # Invented credentials.
    identity, secret = "AKIA" + "Q7" * 8, "wJb7rXUtnFEMI/K7MDENG+bPxRfiCYinvented01"
    texts = [f"AWS_ACCESS_KEY_ID={identity}\nAWS_SECRET_ACCESS_KEY{form}\nend" for form in (f"={secret}", f" = {secret}", f'="{secret}"')]
    docs = documents(spark, [(i, t, "en") for i, t in enumerate(texts)])
    masked = [r["text"] for r in secret_scan.mask_secrets(docs).orderBy("doc_id").collect()]
    assert masked == [t.replace(identity, "[SECRET]").replace(secret, "[SECRET]") for t in texts]


def test_long_parts_link_to_what_is_near_their_ends(spark):
    # Invented credentials.
    key, url = "aB3" * 270, "https://files.example.org/" + "a/" * 220
    texts = [f"{key} user: bob", f"user: bob {key}", f"{url} {key[:30]}", f"{key} {'- ' * 110}user: bob", f"{'- ' * 95}user: anna1234567 {'- ' * 95}{key[:30]}"]
    docs = documents(spark, [(i, t, "en") for i, t in enumerate(texts)])
    found = {r["doc_id"]: [secret_scan.KINDS[s["rank"]] for s in r["spans"]] for r in secret_scan.find_secrets(docs).collect()}
    assert found == {0: ["key", "account"], 1: ["account", "key"], 2: ["endpoint", "key"], 3: [], 4: ["account", "key"]}


def test_texts_with_very_many_secrets(spark):
    # Invented credentials; hexadecimal strings also overlap assigned ones, at block ends too.
    rng = random.Random(7)
    texts = ["".join(rng.choice([f"\U0001f600 token={rng.getrandbits(80):020x};", f"{rng.getrandbits(80):020x} ", "é some words ", "AKIA" + "B" * 16 + " "])
                     for _ in range(n)) for n in (127, 128, 129, 400, 20_000)]
    docs = documents(spark, [(i, t, "en") for i, t in enumerate(texts)])
    found = {r["doc_id"]: [(s["start"], s["end"]) for s in r["base"]] for r in secret_scan.find_secrets(docs).collect()}
    masked = {r["doc_id"]: r["text"] for r in secret_scan.mask_secrets(docs).collect()}
    for i, text in enumerate(texts):
        matches = [m.span() for p in (secret_scan.ASSIGN, secret_scan.ACCESS, secret_scan.HEX) for m in re.finditer(p, text)]
        assert sorted(found[i]) == sorted(matches)
        assert masked[i] == re.sub(f"(?:token=)?[0-9a-f]{{20}}|{secret_scan.ACCESS}", "[SECRET]", text)


def test_questions_are_found_with_other_numbers_and_names(spark):
    item = "Yesterday Anna Smith bought 12 apples for 5 dollars and then ate 3 apples with Anna while it rained outside."
    other = item.replace("Anna Smith", "Bob Jones").replace("Anna", "Bob").replace("12", "1,700").replace(" 5 ", " 8 ")
    docs = documents(spark, [(1, f"Some words before. {item} And after.", "en"), (2, other, "en"), (3, "It rained outside while she ate apples.", "en"),
                             (4, None, "en"), (5, "", "en")])
    items = spark.createDataFrame([(10, item), (11, None), (12, "")], "item_id long, text string")
    found = decontamination.contaminated_documents(docs, items)
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(1, 10), (2, 10)]
    assert sorted(r["doc_id"] for r in decontamination.without_benchmark(docs, items).collect()) == [3, 4, 5]


def test_each_occurrence_of_a_question_is_judged_alone(spark):
    item = "A farmer sells 12 eggs in the morning and 30 eggs in the evening, so how many eggs are sold in 4 days?"
    variant = item.replace("12", "7").replace("30", "55").replace("4 days", "9 days")
    numbers = "3 14 15 92 65 35 89 79 32 38 46 26"
    longer = item.replace("in the evening", "late in the quiet evening")
    mixed = " ".join(f"A farmer sells {n} eggs in the morning." for n in range(9))
    docs = documents(spark, [(1, f"{item} {variant}", "en"), (2, f"Add these: {numbers}", "en"), (3, f"{variant} Or: {longer}", "en"),
                             (4, mixed, "en"), (5, " ".join([item] * 3), "en")])
    items = spark.createDataFrame([(10, item), (11, numbers)], "item_id long, text string")
    found = decontamination.contaminated_documents(docs, items).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(1, 10), (2, 11), (3, 10), (5, 10)]
    assert {r["doc_id"]: r["first_word"] for r in found}[2] == 2


def test_names_at_the_start_of_sentences_are_placeholders(spark):
    item = "Tom has 5 apples. Tom buys 3 more. How many apples does Tom have now?"
    renamed = item.replace("Tom", "Mary").replace("5", "8")
    docs = documents(spark, [(1, renamed, "en"), (2, f"They asked, How so? {item}", "en"), (3, "Tom has a dog. How old does Tom look?", "en")])
    items = spark.createDataFrame([(10, item)], "item_id long, text string")
    found = decontamination.contaminated_documents(docs, items)
    assert sorted(r["doc_id"] for r in found.collect()) == [1, 2]


def test_marginals_match_all_taggings():
    rng = np.random.default_rng(3)
    emission, follows = rng.normal(size=(2, 5)), rng.normal(size=(2, 2))
    p, pairs = toxicity.marginals(emission, follows)
    expected_pairs = np.zeros((2, 2))
    for row in range(2):
        total, toxic, seen = 0.0, np.zeros(5), np.zeros((2, 2))
        for code in range(32):
            tags = [code >> k & 1 for k in range(5)]
            weight = np.exp(sum(e * t for e, t in zip(emission[row], tags)) + sum(follows[a, b] for a, b in zip(tags, tags[1:])))
            total += weight
            toxic += weight * np.array(tags)
            for a, b in zip(tags, tags[1:]):
                seen[a, b] += weight
        np.testing.assert_allclose(p[row], toxic / total)
        expected_pairs += seen / total
    np.testing.assert_allclose(pairs, expected_pairs)


def test_toxic_words_are_learned_from_document_labels(spark):
    plain = sentences("rain wind cloud morning station report quiet valley river stone", 200, 4)
    toxic = [" ".join([t, "grumbag!", t, "Grumbag", "nastling"]) for t in plain[:60]]
    rows = [(i, t, "en") for i, t in enumerate(toxic + plain)]
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(len(rows))], "doc_id long, toxic int")
    model = toxicity.train_toxicity_model(documents(spark, rows), labels)
    asked = documents(spark, [(1, "rain grumbag, nastling\ngrumbag wind", "en"), (2, plain[0], "en"), (3, None, "en"), (4, "", "en")])
    found = {r["doc_id"]: r["t"] for r in asked.select("doc_id", toxicity.toxicity(model, F.col("text")).alias("t")).collect()}
    assert found[1]["score"] > 0.7 > 0.3 > max(found[i]["score"] for i in (2, 3, 4))
    assert found[1]["spans"] == [[5, 13], [14, 22], [23, 30]] and found[3]["spans"] == []


def test_texts_are_tagged_on_their_own():
    rng = np.random.default_rng(3)
    lengths, follows = [1, 63, 64, 65, 0, 129, 700, 2], rng.normal(size=(2, 2))
    emission = rng.normal(size=sum(lengths)) * 4
    alone = [toxicity.marginals(e[None], follows)[0][0] for e in np.split(emission, np.cumsum(lengths)[:-1]) if len(e)]
    assert np.allclose(toxicity.text_marginals(emission, lengths, follows), np.concatenate(alone), atol=1e-9)


def test_equal_texts_score_equally(spark):
    weights = np.zeros(1 << toxicity.FEATURE_BITS, np.float32)
    weights[toxicity.features_of("bad")[0]] = 6
    model = toxicity.ToxicityModel(weights, -4.0, np.array([[1.0, -1.0], [-1.0, 1.0]]), np.array([2.0, 1.0, -2.0]))
    texts = ["bad", "fine day", "a bad day", "bad " * 300, "fine day", "", "a bad day", "bad"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = rows.select("text", toxicity.toxicity(model, F.col("text")).alias("t")).collect()
    assert len({(r["text"], r["t"]["score"]) for r in found}) == len(set(texts))


def test_masking_keeps_columns_with_dots(spark):
    # The credential is made up for the test.
    docs = spark.createDataFrame([(1, "password: abcdefghijkl1", 5)], ["doc_id", "text", "a.b"])
    assert [tuple(r) for r in secret_scan.mask_secrets(docs).collect()] == [(1, "[SECRET]", 5)]
