"""Hand-worked cases for each operator, including boundaries, null, empty and
whitespace-only text, characters outside the BMP and a text column that is
not named ``text``."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from refinery.operators import clean, filters, korean, split
from refinery.operators.html import html_to_prose_expr


def one(spark, value, expr_fn, col="body"):
    df = spark.createDataFrame([(value,)], f"{col} string")
    return df.select(expr_fn(col).alias("out")).first()["out"]


def judge(spark, value, judgement_fn, col="body"):
    df = spark.createDataFrame([(value,)], f"{col} string")
    j = judgement_fn(F.col(col))
    return df.select(*[v.alias(k) for k, v in j.items()]).first().asDict()


def test_length_counts_code_points_after_stripping(spark):
    assert judge(spark, "\n abc\t", lambda t: filters.judge_length(t, 3, 3))["keep"] is True
    # A character outside the BMP counts once.
    assert judge(spark, " 𝒳ab ", lambda t: filters.judge_length(t, 3, 3))["n_chars"] == 3
    assert judge(spark, "　a ", lambda t: filters.judge_length(t, 1, 1))["keep"] is True
    assert judge(spark, None, filters.judge_length) == {"n_chars": None, "keep": False}


def test_mean_word_length(spark):
    r = judge(spark, "ab abcd", filters.judge_mean_word_length)
    assert r["mean_word_len"] == 3.0 and r["keep"] is True
    assert judge(spark, "", filters.judge_mean_word_length) == {"mean_word_len": None, "keep": False}
    assert judge(spark, " \t ", filters.judge_mean_word_length)["keep"] is False


def test_symbol_ratio(spark):
    r = judge(spark, "#a# b c d", lambda t: filters.judge_symbol_ratio(t, 0.25))
    assert r["keep"] is True and abs(r["symbol_ratio"] - 0.25) < 1e-9
    r = judge(spark, "a... b… #c d", filters.judge_symbol_ratio)
    assert abs(r["symbol_ratio"] - 0.75) < 1e-9 and r["keep"] is False
    assert judge(spark, "", filters.judge_symbol_ratio) == {"symbol_ratio": 0.0, "keep": True}


def test_bullet_ellipsis(spark):
    r = judge(spark, "* a\n\n* b", lambda t: filters.judge_bullet_ellipsis(t, 0.7, 0.3))
    assert abs(r["bullet_ratio"] - 2 / 3) < 1e-9 and r["keep"] is True
    r = judge(spark, "- a\r\nb...\r\nc…", filters.judge_bullet_ellipsis)
    assert r["bullet_ratio"] == 0.0 and abs(r["ellipsis_ratio"] - 2 / 3) < 1e-9 and r["keep"] is False
    assert judge(spark, "", filters.judge_bullet_ellipsis)["bullet_ratio"] == 0.0


def test_script_ratios(spark):
    assert judge(spark, "가abc", filters.judge_korean_ratio)["keep"] is False  # exactly 1/4 fails
    assert judge(spark, "漢字", filters.judge_korean_ratio)["keep"] is True
    assert judge(spark, "", filters.judge_korean_ratio) == {"korean_ratio": 0.0, "keep": False}
    assert judge(spark, "ありがとう", filters.judge_japanese_ratio)["keep"] is True
    assert judge(spark, "ー・。", filters.judge_japanese_ratio)["japanese_ratio"] == 0.0
    assert judge(spark, "中文字", filters.judge_chinese_ratio)["keep"] is True
    assert judge(spark, "𠀀中", filters.judge_chinese_ratio)["chinese_ratio"] == pytest.approx(0.5)
    assert judge(spark, "สวัสดี", filters.judge_thai_ratio)["keep"] is True


def test_romance_ratio_counts_runs(spark):
    r = judge(spark, "Hola qué tal amigo mío", filters.judge_romance_ratio)
    assert r["es_ratio"] == pytest.approx(5 / 18)
    assert r["ro_ratio"] == pytest.approx(6 / 18)


def test_separators(spark):
    r = judge(spark, "あ、い、う", filters.judge_separators)
    assert r["comma_ratio"] == pytest.approx(0.4) and r["keep"] is False
    assert judge(spark, "", filters.judge_separators) == {"space_ratio": None, "comma_ratio": None, "keep": False}


def test_blocklist_and_word_lists(spark):
    r = judge(spark, "a BAD word and bad", lambda t: filters.judge_blocklist(t, ["bad", "BAD", "zzz"]))
    assert r == {"hits": 2, "keep": False}
    assert judge(spark, None, lambda t: filters.judge_blocklist(t, ["x"])) == {"hits": 0, "keep": False}
    r = judge(spark, "a b", lambda t: filters.judge_stopword_coverage(t, ["a", "b", "c"]))
    assert r["coverage"] == pytest.approx(2 / 3) and r["keep"] is True


@pytest.mark.parametrize(
    "fn,value,expected",
    [
        (clean.normalize_whitespace_expr, " a 　b\t\tc ", "a b\t\tc"),
        (clean.decode_entities_expr, "a&lt;br&gt;b<Br>&amp;lt;", "a\nb<Br>&lt;"),
        (clean.decode_entities_expr, "x< br />y<BR>z<br class=a>", "x\ny\nz<br class=a>"),
        (clean.normalize_unicode_expr, "각", "각"),
        (clean.normalize_unicode_expr, "aᄀb", "ab"),
        (korean.reduce_korean_repeats_expr, "ㅋㅋㅋ쿠ㅜㅜㅜ", "ㅋㅋㅜㅜ"),
        (korean.reduce_korean_repeats_expr, "앜ㅋㅋ", "아ㅋㅋ"),
        (korean.reduce_korean_repeats_expr, "좋아ㅋㅋㅋ 1000", "좋아ㅋㅋ 1000"),
        (clean.reduce_japanese_repeats_expr, "wwwww笑笑", "www笑"),
        (clean.reduce_japanese_repeats_expr, "WWWW ｗｗｗｗ", "WWWW ｗｗｗｗ"),
        (clean.reduce_emoticons_expr, ":D:D:D:D", ":D:D"),
        (clean.reduce_emoticons_expr, ":D :D :D", ":D :D :D"),
        (clean.remove_markers_expr, "a […] b [...]", "a  b [...]"),
        (clean.strip_footnote_marks_expr, "x^1 y x^[2] ^1,2,3—z ^a", "x y x z ^a"),
        (clean.remove_repeated_phrases_expr, "a b c d X a b c d", "a b c X b c d"),
        (clean.remove_repeated_phrases_expr, "a b c X a b c", "a b c X a b c"),
        (clean.collapse_repeated_words_expr, "go go go\nnow", "go now"),
        (clean.collapse_repeated_words_expr, "  ", ""),
        (lambda c: clean.strip_boilerplate_expr(c, ["Copyright"]), "Body. [Copyright X] more", "Body."),
        (lambda c: clean.strip_boilerplate_expr(c, ["TEL:"]), "  no marker here ", "no marker here"),
    ],
)
def test_rewrites(spark, fn, value, expected):
    assert one(spark, value, fn) == expected
    assert one(spark, None, fn) is None


def test_split_sentences(spark):
    assert one(spark, "A. B!\nC", split.sentences) == ["A.", "B!", "C"]
    assert one(spark, "", split.sentences) == [""]
    assert one(spark, "a\r\nb\rc", split.sentences) == ["a", "b\rc"]


def test_chunks_hand_worked(spark):
    got = one(spark, "a b.\nc.\nd e f g h i", lambda c: split.chunks(c, 2, 4))
    assert got == ["a b.\nc.\n", "d e f g ", "h i"]
    assert one(spark, "", lambda c: split.chunks(c, 2, 4)) == []


def test_line_chunks(spark):
    text = "\n".join(f"l{i}" for i in range(20))
    assert one(spark, text, lambda c: split.line_chunks(c, 20)) == [" ".join(f"l{i}" for i in range(20))]
    assert one(spark, "\r\n\n", lambda c: split.line_chunks(c, 20)) == []


def test_tokenize_japanese(spark):
    toks = one(spark, "東京へ行きますカタカナabc123。 x", split.tokenize_japanese)
    assert toks == ["東京", "へ", "行", "きます", "カタカナ", "abc123", "。", "x"]


def test_html_to_prose(spark):
    # Invented page for the test.
    page = (
        "<html><head><title>t</title><style>p{}</style></head><body>"
        "<script>var a = '</p>';</script><h1>Head line.</h1>"
        "<p>First real sentence here. Read this at http://x.test/a now.</p>"
        "<p>Second sentence, with &amp; entity. Plus more text Vunan lido and the rest.</p>"
        "<!-- comment --><footer>a = b;</footer></body></html>"
    )
    out = one(spark, page, lambda c: html_to_prose_expr(c, ["Vunan lido"]))
    assert out == "First real sentence here. Read this at now. Second sentence, with & entity. Plus more text"
    assert one(spark, "plain text, no tags", lambda c: html_to_prose_expr(c, [])) == "plain text, no tags"


def test_html_keeps_every_sentence_beside_menus_and_headings(spark):
    # Invented page; its menu, heading and list have no full stops.
    page = """<body><nav><a href="/">Home</a> <a href="/n">News</a></nav><ul><li>Shop<li>Contact</ul>
        <h1>The old mill</h1><p>The mill stands
        by the <a href="/river">river</a>. It is <b>very</b> old.<p>Nobody lives there<br>any more.
        <h2>Guests</h2>Two guests came, <img src="x.png">and they stayed.<ul><li>They had bread.</li><li>Prices</li></ul>
        <p><a href="/1">More about mills and rivers</a></p><button>Send</button></body>"""
    out = one(spark, page, lambda c: html_to_prose_expr(c, []))
    assert out == "The mill stands by the river. It is very old. Nobody lives there any more. Two guests came, and they stayed. They had bread."


def test_vote_rules(spark):
    from refinery.operators.language import vote_expr

    rows = [
        (["es"] * 5 + ["fr"] * 4 + ["it"], [0.99] * 10, "es fr"),
        (["es"] * 10, [0.99] * 5 + [0.5] * 5, ""),
        (["fr", "es"], [0.9, 0.9], "es fr"),  # a tie goes to the smaller code
        ([], [], ""),
    ]
    df = spark.createDataFrame([(a, b) for a, b, _ in rows], "l array<string>, s array<double>")
    got = [r[0] for r in df.select(vote_expr(F.col("l"), F.col("s"))).collect()]
    assert got == [e for _, _, e in rows]


def test_word_shingles(spark):
    from refinery.operators.minhash import word_shingles

    assert one(spark, "a b c", lambda c: word_shingles(c, 2)) == ["a_b", "b_c"]
    assert one(spark, "a", lambda c: word_shingles(c, 2)) == []


def test_romance_phone_is_masked_as_phone(spark):
    from refinery.operators import pii

    out = spark.createDataFrame([("tel +34612345678 hoy",)], "t string").select(
        pii.mask("t", pii.ROMANCE_RULES).alias("m")
    ).first().m
    assert out.n_tel == 1 and out.n_acc == 0 and out.text.startswith("tel <|tel_start|>+")


def test_email_before_url(spark):
    from refinery.operators import pii

    # Invented address for the test.
    out = spark.createDataFrame([("write to Ann.Lee@Mail.example.org today",)], "t string").select(
        pii.mask("t", pii.EMAIL_URL_RULES).alias("m")
    ).first().m
    assert (out.n_email, out.n_url) == (1, 0)
