"""Rule-based text quality: measures and thresholds as one column expression.

The thresholds are a table.  :func:`quality` compiles it into a single
expression of Spark's own functions, so judging a corpus is one projection over
the scan: no shuffle, no Python, and a cost that is linear in the text (times the
logarithm of its length for finding repeats).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import unused_name

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3

# Frequent function words of each language, without those that are common content words in another.
STOP_WORDS = (
    "the of and to in is that for it with as was be by on are this have from not "
    "le la les des et du une est que dans pour qui pas sur par un en "
    "der die das und zu den von mit sich auf für ist nicht ein eine dem "
    "el los las y del se por con una su para al lo como más o de "
    # Germanic
    "het een van dat niet zijn voor met aan ook op te och att som det inte på är av till jag "
    "og ikke til er jeg har af ikkje eg við það ekki sem að og í á "
    "די און איז פֿון פון אַז האָט מיט נישט דער "
    # Romance
    "il di che non è per sono della gli più e não uma os um mais do da em și nu este care cu pe din mai la "
    "amb els és per més i non unha os dels lo "
    # Slavic
    "и в не на что с он как это по но из у за та що не від як це для до з і й ў што не як гэта да "
    "nie się że jest z w na do jak to je že se ale jako jsou sa som nie je ktorý ktoré "
    "да се от са за като си у је су на сам што i u je su za kao koji nije in ki ne pa so bi за од во со "
    # Uralic, Turkic
    "ja on ei että oli se hän mutta ovat kuin ja ka et oma kui aga az és hogy nem egy volt meg csak "
    "ve bir bu için ile çok olarak daha və üçün ilə bu da de және мен бұл бір үшін да де жана бул менен бир va bilan uchun bu bir we bilen üçin "
    # Semitic
    "في من على إلى أن التي الذي هذا هذه عن مع كان لا ما و של את על לא זה הוא כי עם היא גם או li ta il ma hu "
    "ነው እና ላይ ውስጥ ይህ ነበር ወደ "
    # Indo-Aryan
    "के का की में है और से को पर यह ने नहीं کے کا کی میں ہے اور سے کو پر یہ نے نہیں এবং এই না করে থেকে এক ও তার জন্য "
    "आणि आहे या हे व तर नाही होते અને છે આ એ માટે કે તે ਦੇ ਦਾ ਦੀ ਵਿੱਚ ਹੈ ਅਤੇ ਨੂੰ ਤੋਂ ਨੇ र छ को मा यो पनि हो සහ මේ ඒ ද වූ "
    # Baltic, Albanian, Basque
    "ir kad yra su buvo iš tai ne į apie un ar ka bija no par uz dhe në të e që është për nga ka eta da ez bat du izan dira "
    # Vietnamese, Indonesian, Malay, Filipino
    "và của là có không được một những trong cho các với này đã để người dan yang di ini itu untuk dengan pada tidak dari ke akan adalah ada oleh "
    "ang ng sa mga na ay ito siya hindi para "
    # Swahili, Hausa, Somali, Yoruba, Zulu
    "na ya wa kwa ni katika la za kuwa hii cha yake pia da ta ba shi wannan an cikin oo iyo ka ku waa uu ay soo ti ní àwọn tí fún náà ukuthi futhi uma kodwa "
    # Celtic, Greek
    "agus an na ar tá is bhí sé le yn y yr ac ei ar wedi mae bha tha agus ann eo ha ar ul an "
    "και το η ο να του της την με για από είναι που σε τα τον στην στο δεν οι των"
).split()

# Scripts of the languages above.
_SCRIPTS = "".join(rf"\p{{Is{s}}}" for s in "Latin Cyrillic Greek Arabic Hebrew Ethiopic Devanagari Bengali Gujarati Gurmukhi Sinhala".split())


def _has_stop_words(text: Column) -> Column:
    """Whether half of a text's letters or more belong to scripts with listed stop words."""
    return 2 * F.regexp_count(text, F.lit(f"[{_SCRIPTS}&&\\p{{L}}]")) >= F.regexp_count(text, F.lit(r"\p{L}"))


_NO_SPACES = "".join(rf"\p{{Is{s}}}" for s in "Han Hiragana Katakana Thai Lao Khmer Myanmar Tibetan".split())


def _has_spaces(text: Column) -> Column:
    """Whether at most half of a text's letters belong to scripts that put no spaces between words."""
    return 2 * F.regexp_count(text, F.lit(f"[{_NO_SPACES}&&\\p{{L}}]")) <= F.regexp_count(text, F.lit(r"\p{L}"))


@dataclass(frozen=True)
class Rule:
    """A measure and the closed range that a text must keep to, if the rule ``applies`` to it."""

    name: str
    measure: Callable[[Column], Column]
    low: float = float("-inf")
    high: float = float("inf")
    applies: Callable[[Column], Column] = lambda text: F.lit(True)


def _share(part: str, whole: str) -> Callable[[Column], Column]:
    return lambda m: m[part] / F.greatest(m[whole], F.lit(1))


RULES = (
    Rule("words", lambda m: m["n_words"], low=50),
    Rule("mean word length", _share("word_chars", "n_words"), 3, 12, applies=_has_spaces),
    Rule("symbols per word", _share("n_symbols", "n_words"), high=0.1),
    Rule("stop words per word", _share("n_stop_words", "n_words"), low=0.06, applies=_has_stop_words),
    Rule("words with a letter", _share("n_letter_words", "n_words"), low=0.8),
    Rule("capital letters per character", _share("n_capitals", "word_chars"), high=0.3),
    Rule("repeated lines per line", _share("n_dup_lines", "n_lines"), high=0.3),
    Rule("bullet lines per line", _share("n_bullet_lines", "n_lines"), high=0.9),
    Rule("lines cut off by dots per line", _share("n_cut_lines", "n_lines"), high=0.3),
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of REPEAT_WINDOW words that occurs twice or more.

    Window hashes are sorted with their positions, so equal windows become
    neighbours; the covered words are then counted from left to right.
    """
    last = F.size(words) - REPEAT_WINDOW + 1
    windows = F.transform(
        F.slice(words, 1, F.greatest(last, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, *(F.get(words, i + k) for k in range(1, REPEAT_WINDOW))).alias("hash"), i.alias("at")),
    )
    repeated = _let(
        F.sort_array(windows),
        lambda s: F.filter(
            s, lambda w, i: w["hash"].eqNullSafe(F.get(s, i - 1)["hash"]) | w["hash"].eqNullSafe(F.get(s, i + 1)["hash"])
        ),
    )
    return F.aggregate(
        F.sort_array(F.transform(repeated, lambda w: w["at"])),
        F.struct(F.lit(0).alias("count"), F.lit(0).alias("end")),
        lambda seen, at: F.struct(
            (seen["count"] + at + REPEAT_WINDOW - F.greatest(at, seen["end"])).alias("count"), (at + REPEAT_WINDOW).alias("end")
        ),
        lambda seen: seen["count"],
    )


def _measures(text: Column, words: Column) -> Column:
    """Everything that the rules refer to, as a struct of long columns."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    long = {
        "n_words": F.size(words),
        "word_chars": F.length(F.translate(text, WHITE_SPACE, "")),
        "n_symbols": F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
        "n_repeat_words": _repeated_words(words),
        "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))),
        "n_letter_words": F.size(F.filter(words, lambda w: w.rlike(r"\p{L}"))),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
    }
    by_line = _let(
        lines,
        lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            F.size(F.filter(x, lambda line: line.rlike(r"^\s*[-*•‣▪●]"))).cast("long").alias("n_bullet_lines"),
            F.size(F.filter(x, lambda line: line.rlike(r"(\.\.\.|…)\s*$"))).cast("long").alias("n_cut_lines"),
        ),
    )
    names = ("n_lines", "n_dup_lines", "n_bullet_lines", "n_cut_lines")
    return _let(
        by_line, lambda x: F.struct(*(c.cast("long").alias(n) for n, c in long.items()), *(x[n].alias(n) for n in names))
    )


def quality(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Struct of the measures, ``base_failed``, ``failed_rules`` and ``kept`` for one text.

    ``base_failed`` marks texts of under 50 words and those with more than half of
    their words in repeated windows; ``kept`` also asks every rule of the table.  A
    NULL text counts as one without words, and is not kept.
    """
    plain = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(plain, f"[{WHITE_SPACE}]+"), lambda w: w != "")

    def verdict(m: Column) -> Column:
        failed = F.filter(
            F.array(
                *(
                    F.when(((r.measure(m) < F.lit(r.low)) | (r.measure(m) > F.lit(r.high))) & r.applies(plain), F.lit(r.name))
                    for r in rules
                )
            ),
            lambda name: name.isNotNull(),
        )
        base_failed = (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
        return F.struct(
            m.alias("measures"),
            base_failed.alias("base_failed"),
            failed.alias("failed_rules"),
            (~base_failed & (F.size(failed) == 0)).alias("kept"),
        )

    return _let(_let(words, lambda w: _measures(plain, w)), verdict)


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: its id, all measures, ``base_failed``, ``failed_rules`` and ``kept``."""
    judged = docs.select(F.col(id_col), quality(F.col(text_col), rules).alias("quality_"))
    return judged.select(id_col, "quality_.measures.*", "quality_.base_failed", "quality_.failed_rules", "quality_.kept")


def keep_good_documents(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` that pass the base conditions and every rule, with their columns unchanged."""
    mark = unused_name(docs, "quality")
    return docs.withColumn(mark, quality(F.col(text_col), rules)["kept"]).filter(F.col(mark)).drop(mark)
