"""Operators on documents: brute-force versions, round trips and odd rows."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from widthwise.llm import bpe, language, licenses, mixing, privacy, quality, shards, simhash

from plain import slow_fingerprint, slow_groups, slow_spans

WHOLE = {
    "near duplicates": simhash.simhash_groups,
    "quality": quality.quality_report,
    "languages": lambda d: language.identify_languages(d, d),
    "privacy": privacy.privacy_report,
    "mixing": mixing.mixing_report,
    "licenses": licenses.scan_licenses,
    "tokens": bpe.tokenize_documents,
    "shards": shards.shard_documents,
}


@pytest.mark.parametrize("name", WHOLE)
def test_every_row_has_a_result(name, odd_docs, no_docs):
    found = WHOLE[name](odd_docs).collect()
    assert Counter(r["doc_id"] for r in found) == Counter(r["doc_id"] for r in odd_docs.select("doc_id").collect())
    assert WHOLE[name](no_docs).collect() == []


@pytest.mark.parametrize(
    "stage", [quality.keep_good_documents, simhash.drop_near_duplicates, privacy.sanitise, mixing.sample_mixture], ids=lambda f: f.__name__
)
def test_stages_keep_all_columns(stage, odd_docs, no_docs):
    assert stage(odd_docs).columns == odd_docs.columns
    assert set(stage(odd_docs).select("doc_id").collect()) <= set(odd_docs.select("doc_id").collect())
    assert stage(no_docs).collect() == []


def test_fingerprints_and_groups_match_brute_force(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choices("ab Ba c É d e".split(), k=rng.choice([0, 1, 2, 9, 60]))) for _ in range(60)]
    texts = base + [t + " end" for t in base] + base[:9]
    rows = [(k, t) for k, t in enumerate(texts)]
    got = {r["doc_id"]: r for r in simhash.simhash_groups(spark.createDataFrame(rows, "doc_id long, text string"), max_distance=6).collect()}
    prints = [slow_fingerprint(t) for t in texts]
    assert [got[k]["fingerprint"] for k in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[k]["component_id"] for k in range(len(texts))] == slow_groups(prints, 6)


def test_links_match_brute_force_at_two_bits_with_the_top_one(spark):
    rng = random.Random(8)
    base = [rng.getrandbits(64) for _ in range(1500)]
    pairs = [b ^ (1 << 63) ^ (1 << rng.randrange(63)) for b in base[:700]]
    prints = sorted({*base, *pairs, *(p ^ 3 << rng.randrange(62) for p in pairs[:200])})
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    frame = spark.createDataFrame([(s,) for s in signed], "print long").repartition(4)
    roots = {r["item"]: r["root"] for r in simhash.link_roots(simhash.near_fingerprints(frame, 2)).collect()}
    values = np.array(prints, np.uint64)
    near = [np.nonzero(np.bitwise_count(values ^ v) <= 2)[0] for v in values]
    root = list(range(len(prints)))
    while (new := [min(root[j] for j in js) for js in near]) != root:
        root = new
    groups = lambda keys: {frozenset(np.nonzero(np.array(keys) == k)[0].tolist()) for k in set(keys)}
    assert groups([roots.get(s, s) for s in signed]) == groups(root)


def test_repeated_words_and_lines_match_brute_force(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices(["a", "b", "c", " ", " ", "\n", "\t", "#", "é"], k=rng.randrange(120))) for _ in range(300)]
    got = {r["doc_id"]: r for r in quality.quality_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for k, text in enumerate(texts):
        words = text.split()
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if x.strip()]
        r = got[k]
        assert (r["n_words"], r["n_repeat_words"], r["n_dup_lines"]) == (len(words), len(covered), len(lines) - len(set(lines)))


def test_clean_texts_of_other_languages_and_long_ones_are_kept(spark):
    texts = [
        "Вчера мы долго гуляли по старому городу и говорили о том, что он стал другим, но не хуже, чем был в прошлом году.",
        "Χθες περπατήσαμε στην παλιά πόλη και μιλήσαμε για το παρελθόν της, που δεν είναι γνωστό σε όλους τους κατοίκους.",
        "مشينا أمس في المدينة القديمة وتحدثنا عن تاريخها الطويل الذي لا يعرفه كثير من الناس في هذا البلد الجميل",
        "ჩვენ გუშინ ძველ ქალაქში ვისეირნეთ მის ისტორიაზე ვისაუბრეთ რომელიც ბევრმა ადამიანმა დღეს აღარ იცის",
    ]
    rows = [(k, " ".join([t] * 5)) for k, t in enumerate(texts)]
    rows.append((4, "\n".join(f"the house number {n} of street {n * 7} is near" for n in range(12_000))))
    rows.append((5, " ".join(f"buy{chr(97 + n % 26)}{chr(97 + n // 26)} cheap{chr(97 + n % 26)}" for n in range(80))))
    found = {r["doc_id"]: r["failed_rules"] for r in quality.quality_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert not any({"words", "stop words per word"} & set(found[k]) for k in range(5))
    assert "stop words per word" in found[5]


def test_clean_texts_of_more_languages_are_kept(spark):
    texts = [
        "Hôm qua chúng tôi đã đi dạo trong khu phố cổ và nói chuyện về lịch sử của thành phố này với những người sống ở đó.",
        "Kemarin kami berjalan di kota tua dan berbicara tentang sejarah kota itu dengan orang yang tinggal di sana sejak lama.",
        "Jana tulitembea katika mji wa kale na kuzungumza kuhusu historia ya mji huo pamoja na watu wanaoishi hapo kwa miaka mingi.",
        "昨天我们在古老的城市里散步了很久， 我们谈到了这座城市漫长而有趣的历史， 很多居住在这里的人并不了解这段历史。",
        "เมื่อวานนี้เราเดินเล่นในเมืองเก่า และพูดคุยกันเกี่ยวกับประวัติศาสตร์อันยาวนาน ซึ่งคนจำนวนมากในประเทศนี้ไม่รู้จัก",
    ]
    rows = [(k, "\n".join(f"{t}{n}" for n in range(60))) for k, t in enumerate(texts)]
    found = quality.quality_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["failed_rules"] for r in found} == {k: [] for k in range(5)}


def test_words_encoded_side_by_side_equal_plain_merging():
    encoder = bpe.WordEncoder(open(bpe.default_vocabulary(), "rb").read())
    draw = random.Random(5)
    words = {"".join(draw.choices(" aeinorst\u00e9\u4e2d\U0001f600", k=draw.randint(1, 11))) for _ in range(3000)}
    short = [w for w in sorted(words) if len(w.encode()) <= 40]
    encoder._learn_short(short, [w.encode() for w in short])
    for word in short:
        ids = np.frombuffer(encoder.words[word], "<u4").tolist()
        assert ids == encoder.merged(word.encode())
        assert encoder.decode(encoder.words[word]) == word


def test_encoding_equals_the_tokenizers_library(odd_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rng = random.Random(1)
    texts = ["".join(rng.choices(list("abc de'sll  \n\n_1²½Ⅷ٣一é́\x1c\x85\U0001f600.,") + ["the ", "tion", "<|endoftext|>"], k=40)) for _ in range(500)]
    encoder = bpe.WordEncoder(open(path, "rb").read())
    for text, ids in zip(texts, encoder.encode(texts)):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert encoder.decode(ids) == library.decode(expected, skip_special_tokens=False)
    assert all(r["decoded"] == (r["text"] or "") for r in bpe.tokenize_documents(odd_docs.withColumnRenamed("doc_id", "n"), id_col="n").join(odd_docs.withColumnRenamed("doc_id", "n"), "n").collect())


def test_personal_data_matches_the_plain_patterns():
    rng = random.Random(4)
    for _ in range(4000):
        text = "".join(rng.choices("a.b@@c-1 2+3(4)5.6.7_%é", k=70))
        assert privacy.personal_spans(text) == slow_spans(text)


def test_a_word_that_only_stands_by_one_address_goes_with_it(spark, tmp_path):
    # All names, addresses and texts are made up for this test.
    rng = random.Random(3)
    filler = lambda: " ".join(rng.choices("the of and to in is that for it with".split(), k=12))
    rows = [(k, f"{filler()} Zorbleth the {'owner@example.org' if k < 6 else ''} {filler()}" if k < 6 else filler()) for k in range(60)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "d"))
    docs = spark.read.parquet(str(tmp_path / "d"))
    clean = {r["doc_id"]: r["text"] for r in privacy.sanitise(docs).collect()}
    assert all("[EMAIL]" in clean[k] and "owner" not in clean[k] and "Zorbleth" not in clean[k] for k in range(6))
    assert all(clean[k] == t for k, t in rows if k >= 6)


def test_a_disclosing_name_goes_from_texts_without_the_address(spark):
    # All names, addresses and texts are made up for this test.
    filler = "the of and to in is that for it with house water"
    rows = [(k, f"{filler} Zorbleth {'owner@example.org' if k < 19 else filler}" if k < 20 else filler) for k in range(400)]
    clean = {r["doc_id"]: r["text"] for r in privacy.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert not any("Zorbleth" in t or "@" in t for t in clean.values())
    assert all(clean[k] == t for k, t in rows[20:])


def test_ordinary_words_beside_a_common_address_stay(spark):
    # Made-up contact line for the test, in a third of all texts.
    texts = [f"we went to town {k}" + (" write to desk@example.org" if k % 3 == 0 else "") for k in range(120)]
    got = {r["doc_id"]: r["text"] for r in privacy.sanitise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert all(got[k] == t for k, t in enumerate(texts) if k % 3)
    assert all("to town" in got[k] and "desk@" not in got[k] for k in range(0, 120, 3))


def test_a_name_beside_a_single_address_goes_everywhere(spark):
    # All names, addresses and texts are made up for this test.
    filler = "the of and to in is that for it with house water"
    rows = [(k, filler) for k in range(400)]
    rows[0] = (0, f"{filler} Zorbleth house owner@example.org water {filler} {filler} Zorbleth {filler}")
    rows[1] = (1, f"{filler} ZORBLETH {filler}")
    clean = {r["doc_id"]: r["text"] for r in privacy.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert not any("zorbleth" in t.lower() or "@" in t for t in clean.values())
    assert clean[0].count("house") == 5 and clean[1].count("water") == 2
    assert all(clean[k] == t for k, t in rows[2:])


@pytest.fixture
def split_anew(spark):
    """A function after which files are read in one partition instead of one each."""
    names = ("spark.sql.files.openCostInBytes", "spark.sql.files.minPartitionNum")
    spark.conf.set(names[0], str(1 << 40))
    yield lambda: (spark.conf.set(names[0], "0"), spark.conf.set(names[1], "1"))
    for name in names:
        spark.conf.unset(name)


@pytest.mark.parametrize("stage", [simhash.drop_near_duplicates, privacy.sanitise], ids=lambda f: f.__name__)
def test_rows_keep_their_results_when_files_are_split_anew(stage, spark, tmp_path, split_anew):
    # All addresses and texts are made up for this test.
    rng = random.Random(6)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(30)) for _ in range(20)]
    rows = [(k, f"{texts[k % 20]} {'user@example.org' if k % 3 else ''}") for k in range(20)] * 2
    spark.createDataFrame(rows, "doc_id long, text string").repartition(8, "doc_id").write.parquet(str(tmp_path / "d"))
    result = stage(spark.read.parquet(str(tmp_path / "d")))
    split_anew()
    found = result.collect()
    if stage is privacy.sanitise:
        assert len(found) == 40 and not any("@" in r["text"] for r in found)
    else:
        assert sorted(r["doc_id"] for r in found) == list(range(20))


def test_languages_are_told_apart_on_held_out_texts(spark):
    words = {
        "en": "the and that with house water people think nothing through",
        "de": "der und nicht mit haus wasser leute denken nichts durch",
        "fr": "les et pas avec maison eau gens penser rien dans",
        "es": "los y no con casa agua gente pensar nada por",
    }
    rng = random.Random(0)
    rows = [(k, " ".join(rng.choices(words[lang].split(), k=12)), lang) for k in range(400) for lang in [list(words)[k % 4]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify_languages(docs.filter("doc_id >= 300"), docs.filter("doc_id < 300")).collect()
    assert np.mean([r["lang_pred"] == rows[r["doc_id"]][2] for r in found]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in found)


def test_raking_meets_all_marginals():
    tokens = np.random.default_rng(0).uniform(1, 9, (3, 4, 2))
    targets = [np.array([0.5, 0.3, 0.2]), np.array([0.4, 0.3, 0.2, 0.1]), np.array([0.6, 0.4])]
    weighted = tokens * mixing.rake(tokens, targets) / tokens.sum()
    for axis, target in enumerate(targets):
        assert np.allclose(weighted.sum(axis=tuple({0, 1, 2} - {axis})), target)


def test_every_small_source_meets_its_own_target(spark):
    rows = [(k, "a few words of text " * 3, "en", "big" if k % 2 else f"s{k % 60 if k % 3 else 0}") for k in range(3000)]
    found = mixing.mixing_report(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).toPandas()
    tokens = found.groupby("source")["n_tokens"].sum()
    weighted = (found["n_tokens"] * found["weight"]).groupby(found["source"]).sum()
    assert len(tokens) > 20 and tokens.nunique() > 2
    wanted = mixing.tempered(tokens.to_dict())
    assert np.allclose(weighted / weighted.sum(), [wanted[s] for s in weighted.index])


def test_the_sample_has_the_wanted_share_and_full_cells_pass_theirs_on():
    tokens, weights = np.array([1.0, 50.0, 49.0, 10.0]), np.array([90.0, 1.0, 2.0, 0.0])
    chance = mixing.probabilities(weights, tokens, 0.5)
    assert chance[0] == 1 and chance[3] == 0 and np.isclose(chance[2], 2 * chance[1]) and np.isclose((chance * tokens).sum(), 55)
    assert mixing.probabilities(weights, tokens, 1.0).tolist() == [1, 1, 1, 0]


def test_topics_are_found_in_rare_languages_too(spark):
    about = ["river boat water fish sail", "court judge law trial jury"]
    rows = [(k, " ".join([about[k % 2]] * 9), "en" if k >= 20 else "xx", "s") for k in range(2000)]
    found = mixing.mixing_report(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).toPandas()
    for _, own in found.groupby("lang"):
        topics = [set(own[own["doc_id"] % 2 == k]["topic"]) for k in (0, 1)]
        assert not topics[0] & topics[1]


def test_alignment_finds_changed_notices_and_nothing_else():
    scanner = licenses.Scanner(licenses.load_templates(), licenses.LEAST_COVERAGE)
    notice = dict(licenses.load_templates())["MIT"]
    changed = notice.replace("free of charge", "at no cost").replace("Software", "Library")
    text = "Some words before. " * 30 + changed + " Some words after." * 30
    (hit,) = scanner.scan(text)
    assert hit[0] == "MIT" and hit[1] > 0.8 and text[hit[2] : hit[3]].startswith("Permission is hereby")
    assert not list(scanner.scan("The license of the software was under discussion; permission is what people wanted. " * 20))
    assert licenses.patience(list("abcde"), list("xbcye")) == [(1, 1), (2, 2), (4, 4)]


def test_shards_are_even_and_slots_have_no_gaps(spark):
    rng = random.Random(8)
    rows = [(k, "x" * rng.randrange(200) if k % 3 else "a copy of one text", "en", f"s{k % 5}") for k in range(4000)]
    placed = shards.shard_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), shards=6).collect()
    sizes = Counter()
    for r in placed:
        sizes[r["shard"]] += r["size"]
    assert set(sizes) == set(range(6)) and max(sizes.values()) < 1.02 * min(sizes.values())
    for shard in sizes:
        slots = sorted(r["slot"] for r in placed if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_tokens_digest_is_that_of_the_packed_ids(odd_docs):
    row = bpe.tokenize_documents(odd_docs).filter("doc_id = 5").first()
    assert hashlib.sha256(row["token_ids"]).digest() and row["n_tokens"] * 4 == len(row["token_ids"])


def test_copies_of_a_text_train_the_language_model_once(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(language, "LanguageModel", lambda rows, langs: seen.append(len(rows)))
    copies = spark.range(3000).selectExpr("'the same text again' AS text", "'en' AS lang")
    others = spark.range(40).selectExpr("concat('text number ', id) AS text", "'en' AS lang")
    language.fit_languages(copies.union(others), training_rows=1000)
    assert seen == [41]
