"""Person name detection based on context and corpus-wide word statistics.

1. A regex extracts *candidate spans*: consecutive capitalised words, and words after a title or a
   greeting. In uncased scripts, a span starts at a title or a common name.
2. Each token in a span is classified. It is a *common* word, and so not a name, if the corpus uses
   it as an ordinary word at least once for every three texts that have it in a span. It is a
   *given* name if it is listed or usually precedes another capitalised word. Both ratios are
   independent of corpus size.
3. Rules over the token classes extract the names, which are then replaced across their document.

Everything runs as Spark expressions. A company or town name made of two capitalised words is a
false positive, unless an article or a word such as "Street" disambiguates it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    contains,
    count,
    count_distinct,
    count_if,
    explode_outer,
    length,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    trim,
    when,
)

from lexivote.llm.rows import case_when, doc_key, with_salted_aggregates
from lexivote.plans.joins import broadcast_if_small
from lexivote.plans.lineage import store, stored

# Common given names, by script and gender.
GIVEN_NAMES = {
    ("latin", "male"): (
        "Ahmed Antonio Carlos Charles Daniel David François Giovanni Hans Jacques James John José "
        "Joseph Juan Jürgen Klaus Louis Marco Michael Miguel Mohammed Paul Peter Pierre Richard "
        "Robert Stefan Thomas William"
    ).split(),
    ("latin", "female"): (
        "Aisha Alice Anna Barbara Carmen Elizabeth Emily Emma Fatima Francesca Giulia Isabelle "
        "Jane Jennifer Laura Linda Lucía Maria María Marie Mary Monika Nathalie Patricia Petra "
        "Sabine Sarah Sophie Susan Ursula"
    ).split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    ("greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος".split(),
    ("greek", "female"): "Βασιλική Γεωργία Ελένη Κατερίνα Μαρία Σοφία".split(),
    (
        "arabic",
        "male",
    ): "إبراهيم أحمد حسن حسين خالد عبدالله علي عمر محمد محمود مصطفى يوسف".split(),
    ("arabic", "female"): "خديجة زينب سارة عائشة فاطمة ليلى مريم نورة".split(),
}
TITLES = "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Professor Señor Señora Sir Sr Sra"
ARABIC_TITLES = "الأستاذ الأستاذة الدكتور الدكتورة السيد السيدة الشيخ"
# Words that often, but not always, precede a name.
GREETINGS = "Dear Hello Hi Regards Signed Sincerely Thanks"
PARTICLES = "al bin da de del della der di du van von بن بنت"
# Stop words that are never names, even after a title or a given name, regardless of corpus size.
COMMON_WORDS = (
    "about after all also an and are as ask at be because before but by call contact customer east "
    "email even every everyone for friday from great has have he her here his how however if in is "
    "it its later los meet monday my new no north not now of on only or our please san saturday "
    "see send she since so south sunday team tell thank that their then there these they this "
    "thursday to today tomorrow tuesday united was we wednesday were west what when where which "
    "while who why with world yes yesterday you your "
    "أن إلى التي الذي عن على في قال قالت كان لا ما مع من هذا هو هي"
)
# Nouns that mark a span as an organisation, place or other non-person entity.
NON_PERSON_NOUNS = (
    "agency airport association avenue bank center centre city college commons company corporation "
    "council county foundation group hospital hotel inc institute island lake library licence "
    "license ltd museum park party project river road school society square station street "
    "university valley"
)
# The most common Chinese and Japanese surnames, and context words that precede or follow a name.
HAN_SURNAMES = (
    "佐藤 鈴木 高橋 田中 伊藤 渡辺 山本 中村 小林 加藤 王 李 张 張 刘 劉 陈 陳 杨 楊 黄 黃 赵 趙 吴 吳 "
    "周 徐 孙 孫 马 馬 朱 胡 郭 何 林 罗 羅 郑 鄭 梁 谢 謝 宋 唐 韩 韓 冯 邓 曹 彭"
)
HAN_LEFT_CUES = "我叫 名叫 姓名： 作者： 联系人："
HAN_RIGHT_CUES = "先生 女士 小姐 教授 博士 医生 老师 表示 说 說 氏 様 さん"

BEFORE = r"(?<![\p{L}\p{N}])"
AFTER = r"(?![\p{L}\p{N}])"


def _any_of(words: Iterable[str] | str) -> str:
    return f"(?:{'|'.join(words.split() if isinstance(words, str) else words)})"


_ALL_GIVEN_NAMES = list(chain(*GIVEN_NAMES.values()))
_CAPITALIZED_WORD = (
    r"(?:(?:\p{Lu}['’])?\p{Lu}\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+)?"
    rf"|(?:\p{{Lu}}['’])?\p{{Lu}}{{2,30}}+(?:-\p{{Lu}}{{2,30}}+)?){AFTER}"
)
_TITLE = f"(?i:{_any_of(TITLES)})"
_NAME_SEPARATOR = (
    rf"(?:, |(?<={BEFORE}{_TITLE})\. | )(?:\p{{Lu}}\. |{_any_of(PARTICLES)} ){{0,3}}"
)
_ARABIC_WORD = r"[\u0621-\u064a]{2,30}+"
_ARABIC_START = ARABIC_TITLES.split() + [
    name for name in _ALL_GIVEN_NAMES if re.match(_ARABIC_WORD, name)
]
_HAN = r"\p{IsHan}"
_EAST_ASIAN = r"[\u3000-\u9fff\uff00-\uffef]"
_HAN_NAME = _any_of(
    (
        rf"(?<={_any_of(HAN_LEFT_CUES)}){_HAN}{{2,3}}",
        rf"{_any_of(HAN_SURNAMES)}{_HAN}{{1,2}}?(?={_any_of(HAN_RIGHT_CUES)})",
        rf"(?<!{_EAST_ASIAN}){_any_of(HAN_SURNAMES)}{_HAN}{{1,2}}(?!{_EAST_ASIAN})",
    )
)
# A span includes its trailing space if the sentence continues in lowercase.
_CANDIDATE_SPAN = r"(?![a-z ])" + _any_of(
    (
        rf"(?=\p{{Lu}}){BEFORE}(?<!\bthe ){_CAPITALIZED_WORD}(?:{_NAME_SEPARATOR}{_CAPITALIZED_WORD})++(?: (?=\p{{Ll}}))?",
        rf"(?={_ARABIC_WORD}){BEFORE}{_any_of(_ARABIC_START)}(?: {_ARABIC_WORD}){{1,4}}",
        f"(?={_EAST_ASIAN}){_HAN_NAME}",
    )
)
# Tokenises semicolon-joined spans into span terminators, commas and words. A word includes its
# trailing space if an uppercase letter follows.
_TOKEN = r" ?;|,|[\p{L}'’-]++(?: (?=\p{Lu}))?"
_REPEATED_WORD = rf"{BEFORE}(\p{{L}}++)(?:,? \1{AFTER})++"
_ORDINARY_WORD = r"(?<!\S)[\p{Ll}\p{Lo}]\p{L}*+(?=[.,;:!?،]?(?!\S))"

# Patterns over token classes. The first match wins, and only the "kept" group captures names.
#   t title      h greeting   i initial or particle   a article   f stop word   x non-person noun
#   g given name   n other name   c common word   (G, N, C in all caps; v, u, c when uncased)
#   ; end of a span   e end of a span in mid-sentence
_NAME_RULES = (
    "(?<kept>"
    "[t][i]*+[gnGNuvcx](?:[i]*+[gnGNuv]){0,3}"
    "|[h][,]?[i]*+[gnGN](?:[i]*+[gnGN]){0,3}"
    "|[gn](?:[i]*+[gn]){1,3}+(?![gnGNx]|[c][x])"
    "|[G](?:[i]*+[GN]){1,2}+(?![gnGNcCx])"
    "|[N][N](?=[e])"
    "|[v](?:[i]*+[v])*+(?:[i]*+[u])?"
    "|[gn][,][g](?![i]*+[gn])|[GN][,][G](?![i]*+[GNC]))",
    "[a][gnGN]++",
    "[gnGN]++",
)


def _classify_token() -> Column:
    """Return each token's class code, as used in ``_NAME_RULES``."""
    token = col("token")
    word = col("word")
    n_named = col("n_named")

    def is_in(words: str) -> Column:
        return contains(lit(f" {words.lower()} "), concat(lit(" "), word, lit(" ")))

    def code_by_case(title_code: str, uncased_code: str) -> Column:
        cased_code = when(token.rlike(r"\p{Ll}"), title_code).otherwise(
            title_code.upper()
        )
        return when(token.rlike(r"\p{Lu}"), cased_code).otherwise(uncased_code)

    branches = (
        (token == " ;", "e"),
        (token.isin(";", ","), token),
        (is_in(f"{TITLES} {ARABIC_TITLES}"), "t"),
        (is_in(GREETINGS), "h"),
        (is_in(PARTICLES) | (length(word) == 1), "i"),
        (word == "the", "a"),
        (is_in(COMMON_WORDS), "f"),
        (is_in(NON_PERSON_NOUNS), "x"),
        (is_in(" ".join(_ALL_GIVEN_NAMES)), code_by_case("g", "v")),
        (3 * col("n_ordinary") >= n_named, code_by_case("c", "c")),
        (2 * col("n_leading") >= n_named, code_by_case("g", "v")),
    )
    return case_when(branches).otherwise(code_by_case("n", "u"))


def _extract_names(sequence: Column) -> Column:
    """Extract the names from a sequence of space-terminated ``class:token`` entries."""
    pattern = re.sub(
        r"\[[^]]+]", lambda match: rf"(?:{match[0]}:\S*+ )", "|".join(_NAME_RULES)
    )
    matched_tokens = array_join(
        regexp_extract_all(sequence, lit(rf"(?<!\S)(?:{pattern})"), 1), ""
    )
    return array_union(
        regexp_extract_all(matched_tokens, lit(r"[gnGNuvcx]:(\S+)"), 1),
        regexp_extract_all(sequence, lit(f"u:({_HAN}+)"), 1),
    )


def find_candidate_tokens(docs: DataFrame) -> DataFrame:
    """Tokenise candidate spans into ``(doc, place, token, word)`` rows; ``word`` is lowercase."""
    spans = array_join(regexp_extract_all("text", lit(_CANDIDATE_SPAN), 0), ";")
    terminated_spans = regexp_replace(spans, rf"{_REPEATED_WORD}|(?<=.)\z", ";")
    tokens = regexp_extract_all(terminated_spans, lit(_TOKEN), 0)
    keyed_docs = docs.select(doc_key().alias("doc"), "text")
    exploded = keyed_docs.select(
        "doc", posexplode_outer(tokens).alias("place", "token")
    ).dropna()
    return exploded.withColumn("word", lower(trim("token")))


def _add_ordinary_word_counts(docs: DataFrame, tokens: DataFrame) -> DataFrame:
    """Union the tokens with per-word counts of ``ordinary`` uses, in rows with a null ``doc``."""
    ordinary_word = explode_outer(
        regexp_extract_all("text", lit(_ORDINARY_WORD), 0)
    ).alias("word")
    candidate_words = broadcast_if_small(tokens.select("word").distinct())
    by_word = (
        docs.select(ordinary_word)
        .join(candidate_words, "word", "left_semi")
        .groupBy("word")
    )
    return tokens.unionByName(
        by_word.agg(count("*").alias("ordinary")), allowMissingColumns=True
    )


def find_names(docs: DataFrame) -> DataFrame:
    """Return ``(doc, names)`` for each text with person names; ``names`` is a regex alternation."""
    with stored(find_candidate_tokens(docs)) as tokens, stored(
        _add_ordinary_word_counts(docs, tokens)
    ) as word_usage:
        leading_doc = when(col("token").rlike(r"\p{Ll} "), col("doc"))
        # Uncased words inside a span were also counted as ordinary uses, so subtract them.
        n_uncased = count_if(~col("token").rlike(r"\p{Lu}"))
        token_stats = with_salted_aggregates(
            word_usage,
            ["word"],
            col("doc"),
            n_named=(count_distinct("doc"), F.sum),
            n_leading=(count_distinct(leading_doc), F.sum),
            n_ordinary=(coalesce(F.sum("ordinary"), lit(0)) - n_uncased, F.sum),
        )
        tagged_token = concat(
            _classify_token(), lit(":"), trim("token"), lit(" ")
        ).alias("classed")
        ordered_tokens = sort_array(collect_set(struct("place", tagged_token)))[
            "classed"
        ]
        by_doc = token_stats.dropna(subset="token").groupBy("doc")
        sequences = by_doc.agg(array_join(ordered_tokens, "").alias("sequence"))
        # Sort descending so that a name precedes its own prefixes in the alternation.
        sorted_names = sort_array(_extract_names(col("sequence")), asc=False)
        doc_names = store(
            sequences.select("doc", array_join(sorted_names, "|").alias("names"))
        )
    return doc_names.where(col("names") != "")


def build_name_pattern(names: Column) -> Column:
    """Build a regex for a document's ``names`` and all listed given names, including all caps."""
    return concat(
        lit(rf"{BEFORE}(?=[\p{{Lu}}\p{{Lo}}])(?iu:"),
        names,
        lit(f"|{'|'.join(_ALL_GIVEN_NAMES)}){AFTER}|(?={_EAST_ASIAN})(?:"),
        names,
        lit(")"),
    )
