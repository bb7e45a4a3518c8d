"""Quality votes, repeated passages, benchmark search and secrets on made-up documents."""

import random
import re

from pitwall.llm import decontamination, line_dedup, quality, secret_scan


def words(mark, n):
    return " ".join(f"{mark}{i}" for i in range(n))


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_quality_measures_and_verdicts(spark):
    pick = random.Random(1)
    prose = [" ".join("".join(pick.choices("abcdefgh", k=4)) for _ in range(60 + i)) for i in range(20)]
    junk = [" ".join(w + "%%%" for w in prose[i].split()) for i in range(3)]
    texts = prose + junk + [None, "", "a b c a b c", "x\ny\nx\n\n\n" + prose[0]]
    got = {r.doc_id: r for r in quality.judge_quality(frame(spark, texts)).collect()}
    assert all(got[i].kept for i in range(20)) and not any(got[i].kept for i in range(20, 25))
    assert (got[25].n_words, got[25].n_repeat_words, got[25].word_chars) == (6, 6, 6)
    assert got[26].n_dup_lines == 1 and got[23].n_words == 0
    assert quality.judge_quality(frame(spark, texts).limit(0)).count() == 0


def test_quality_keeps_prose_in_scripts_without_case(spark):
    # Everyday sentences made up for the test; every document holds the words of one in random order.
    sentences = [
        "ذهب الأطفال إلى السوق في الصباح، واشتروا خبزا وحليبا وفاكهة طازجة؟",
        "הילדים הלכו אל השוק בבוקר וקנו לחם, חלב ופירות טריים.",
        "बच्चे सुबह बाज़ार गए और उन्होंने रोटी, दूध तथा ताज़े फल ख़रीदे।",
        "아이들은 아침에 시장에 가서 빵과 우유, 그리고 신선한 과일을 샀다.",
        "بچه\u200cها صبح به بازار می\u200cروند و نان، شیر و میوه می\u200cخرند.",
    ]
    pick = random.Random(2)
    texts = [" ".join(pick.choices(s.split(), k=80)) for s in sentences for _ in range(4)]
    got = quality.judge_quality(frame(spark, texts)).collect()
    assert all(r.n_plain_words == r.n_words == 80 and r.kept for r in got)


def test_short_documents_and_scripts_without_spaces_stay(spark):
    # Everyday sentences made up for the test, joined in random order.
    sentences = [
        "孩子们早上去了市场。", "他们买了面包、牛奶和新鲜水果。", "天气很好，路上有很多人。", "下午大家一起回家吃饭。",
        "子どもたちは朝、市場へ行きました。", "パンと牛乳と果物を買いました。", "天気がよくて人が多かったです。", "午後はみんなで家に帰りました。",
        "เด็กๆไปตลาดในตอนเช้า ", "พวกเขาซื้อขนมปังนมและผลไม้สด ", "อากาศดีและมีคนมากมายบนถนน ", "ตอนบ่ายทุกคนกลับบ้านไปกินข้าว ",
    ]
    pick = random.Random(3)
    good = ["".join(pick.sample(sentences[k : k + 4], 4)) for k in (0, 4, 8) for _ in range(5)] + ["They went to the market.", "Good morning, all."] * 5
    junk = ["### $$$ %%% &&& ||| ***", "BUY!! NOW!! CHEAP!! BUY!!", "", None] * 2
    kept = {r.doc_id for r in quality.drop_low_quality(frame(spark, good + junk)).collect()}
    assert kept == set(range(len(good)))


def test_quality_keeps_columns_with_taken_names(spark):
    docs = frame(spark, ["plain words here " * 2, None]).selectExpr("*", "1 AS kept", "2 AS n_words", "3 AS measures")
    assert quality.drop_low_quality(docs).columns == docs.columns


def test_repeated_passages_leave_all_but_the_first(spark):
    passage = [words("p", 20), words("q", 20), words("r", 20)]
    texts = [
        "\n".join([words("a", 9), *passage, words("b", 9)]),
        "\n".join([words("c", 9), *passage]),
        "\n".join([*passage, words("d", 5)]),
        words("f", 60),
        "x\n" + words("f", 60) + "\ny",
        "x\ny",
        "x\ny",
        None,
        "",
    ]
    docs = frame(spark, texts).selectExpr("*", "1 AS repeats", "2 AS doc")
    docs = docs.union(docs.where("doc_id = 1"))
    result = line_dedup.drop_repeated_passages(docs)
    rows = [(r.doc_id, r.text) for r in result.collect()]
    assert result.columns == docs.columns and len(rows) == 10
    assert dict(rows) == {**dict(enumerate(texts)), 1: words("c", 9), 2: words("d", 5), 4: "x\ny"}
    assert rows.count((1, words("c", 9))) == 2


def test_the_copy_that_stays_keeps_its_short_lines(spark):
    one = [words("p", 40), "Contents", "", words("q", 40)]
    two = [words("r", 60), "", "Contents", words("s", 60)]
    texts = ["\n".join(x) for x in (["Contents", "", words("a", 9)], [words("b", 9), *one], [*one, words("c", 9)], two, [words("d", 9), *two])]
    result = line_dedup.drop_repeated_passages(frame(spark, texts))
    assert {r.doc_id: r.text for r in result.collect()} == {**dict(enumerate(texts)), 2: words("c", 9), 4: words("d", 9)}


def test_benchmark_items_are_found_wherever_they_stand(spark):
    items = [(1, words("a", 12)), (2, words("b", 40)), (3, words("c", 100)), (4, "too few words"), (5, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    fill = words("z", 5000)
    texts = [f"{fill}\n{items[0][1]} {fill}", f"{items[1][1].upper()}\n{items[2][1]}", words("b", 20), fill, None, "", words("c", 85), "too few words"]
    docs = frame(spark, texts)
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated_documents(docs, benchmark).collect()}
    assert found == {(0, 1), (1, 2), (1, 3), (6, 3)}
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()} == {2, 3, 4, 5, 7}
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == len(texts)


def test_secrets_match_direct_search(spark):
    # Made-up credentials.
    texts = ['password: hunter22 x token=ab token:token:abcdefg', 'é Api_Key = "abc.def-123" AKIA' + "Q" * 16 + " " + "0a" * 14, "AKIAAKIA", "", None, 'SECRET="' + "f0" * 13 + '" 𝒳passwd=1234567']
    least = [lambda m: len(m[2]) >= 6, lambda m: len(m[0]) >= 20, lambda m: True]
    for row in secret_scan.find_secrets(frame(spark, texts), rules=secret_scan.BASE_RULES).collect():
        wanted = [
            (m.start(), k, m.end(), rule.kind)
            for k, rule in enumerate(secret_scan.BASE_RULES)
            for m in re.finditer(rule.pattern, texts[row.doc_id] or "")
            if least[k](m)
        ]
        assert [tuple(s) for s in row.secrets] == sorted(wanted)


def test_trigram_queries_hold_for_matches():
    assert secret_scan.trigram_query("[0-9a-f]{24,}") is None
    assert secret_scan._trigrams(secret_scan.trigram_query("AKIA[A-Z0-9]+")) == {"aki", "kia"}
    assert secret_scan._trigrams(secret_scan.trigram_query("(abcd|xyz)+[0-9]")) == {"abc", "bcd", "xyz"}
