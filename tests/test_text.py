"""Tests for tokenization, stop word removal, stemming, term hashing and literal term matching."""

from itertools import product

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql.functions import col, transform

from shelfrank.errors import BadInputError
from shelfrank.functions.analyzer import MAX_STOP_WORDS, Analyzer
from shelfrank.functions.porter2 import stem
from shelfrank.functions.text import (
    split_query,
    count_term_hits,
    tokenize,
    without_stop_words,
)
from shelfrank.plans import sql
from tests.awkward_shop import EDGE_CASE_TEXTS

# Expected word:stem pairs, grouped by the Porter2 rule they exercise.
STEMS = {
    "short or irregular": "a:a is:is 's:'s skies:sky dying:die early:earli news:news bias:bias",
    "apostrophes": "builder's:builder builders':builder 'tis:tis dog's':dog",
    "plurals": "widgets:widget caresses:caress ponies:poni ties:tie gas:gas gaps:gap bus:bus",
    "fixed after the plural": "innings:inning herring:herring proceeds:proceed exceeded:exceed",
    "verb endings": "agreed:agre feed:feed running:run added:ad hoping:hope sing:sing sized:size "
    "troubled:troubl luxuriating:luxuri falling:fall owed:owe boxed:box knittedly:knit",
    "y": "cry:cri say:say dyed:dy happy:happi yelling:yell enjoyable:enjoy",
    "step 2": "conditional:condit valency:valenc digitizer:digit operator:oper feudalism:feudal "
    "decisiveness:decis callousness:callous sensibility:sensibl analogy:analog "
    "pedagogy:pedagogi hopelessly:hopeless quickly:quick fluently:fluentli",
    "step 3": "triplicate:triplic formalize:formal electrical:electr hopeful:hope goodness:good "
    "demonstrative:demonstr formative:format",
    "step 4": "revival:reviv allowance:allow adjustable:adjust replacement:replac adoption:adopt "
    "opinion:opinion agreement:agreement consignment:consign",
    "step 5": "probate:probat rate:rate cease:ceas controlled:control roll:roll",
    "special beginnings": "generously:generous communism:communism arsenal:arsenal "
    "universal:univers organization:organ",
    "other characters": "bolts,:bolts, 2x4s:2x4s cafés:café 木製:木製",
}


@pytest.mark.parametrize("rule", STEMS)
def test_stems(rule):
    expected = dict(entry.split(":") for entry in STEMS[rule].split())
    assert {word: stem(word) for word in expected} == expected


@given(st.text("aeiouybcdlmnstgz'é1", max_size=14))
def test_stem_is_never_longer_than_token(token):
    assert len(stem(token)) <= len(token)


def test_stemmer_matches_reference_sql():
    roots = "' 'y ay b ab at bl hop hopp box say gener commun arsen rat sens conform analog é1"
    suffixes = (
        "s es ss us 's ' ied ies eed eedly ed edly ing ingly y ly e l tional ency ancy ably ently "
        "izer ization ational ation ator alism ality ally fulness ously ousness iveness ivity "
        "bility bly ogy fully lessly alize icate icity ical ful ness ative al ance ence er ic able "
        "ible ant ement ment ent ism ate ity ous ive ize ion sion tion"
    ).split() + [""]
    words = {
        "".join(parts) for parts in product(["", *roots.split()], suffixes, suffixes)
    }
    with duckdb.connect() as connection:
        connection.register("kept_tokens", pa.table({"token": sorted(words)}))
        sql_stems = dict(
            connection.sql(sql.SELECT_STATEMENTS["token_stems"]).fetchall()
        )
    assert {w: (stem(w), sql_stems[w]) for w in words if stem(w) != sql_stems[w]} == {}


def test_tokenization_and_stop_word_removal_match_spark_ml(spark):
    texts = [text for text in EDGE_CASE_TEXTS if text is not None] + [
        "A  b",
        "Deck, 2x4. The end  ",
    ]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    df = Tokenizer(inputCol="text", outputCol="tokens").transform(df)
    df = StopWordsRemover(inputCol="tokens", outputCol="kept").transform(df)
    filtered_tokens = without_stop_words(
        tokenize("text"), Analyzer.english().stop_words
    )
    for row in df.select("tokens", "kept", tokenize("text"), filtered_tokens).collect():
        assert row[2:] == row[:2]


def test_terms_hash_to_known_buckets(spark):
    expected = {"": 13372, "deck": 59, "bracket": 16312, "screw": 10335, "é": 6806}
    terms = spark.createDataFrame([(term,) for term in expected], "term string")
    assert (
        dict(terms.select("term", Analyzer(frozenset()).bucket("term")).collect())
        == expected
    )


@pytest.mark.parametrize("n_buckets", [37, 2**31 - 1])
def test_text_buckets_match_per_term_buckets(spark, n_buckets):
    analyzer = Analyzer(frozenset({"the"}), n_buckets)
    words = [
        "".join(letters)
        for size in range(6)
        for letters in product("aé中🔩", repeat=size)
    ]
    df = spark.createDataFrame(
        [(text,) for text in (*EDGE_CASE_TEXTS, " ".join(words))], "text string"
    )
    expected = transform(analyzer.terms("text"), analyzer.bucket)
    assert (
        df.select(analyzer.buckets("text")).collect() == df.select(expected).collect()
    )


@pytest.mark.parametrize(
    "stop_words, n_buckets", [((), 20_000), ((), 37), (("",), 20_000)]
)
def test_null_text_has_same_buckets_as_empty_text(spark, stop_words, n_buckets):
    analyzer = Analyzer(frozenset(stop_words), n_buckets)
    buckets = (
        spark.sql("SELECT string(NULL) AS text")
        .select(analyzer.buckets("text"))
        .first()[0]
    )
    assert buckets == analyzer.missing_text_buckets


def test_terms_stay_aligned_with_rows_across_arrow_batches(spark, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    texts = [" ", "\t", "the", "the run", "Running the  Decks", "bolts"]
    df = spark.createDataFrame([(text,) for text in texts], "text string").coalesce(1)
    terms = df.select(Analyzer(frozenset({"the", "run"})).terms("text")).collect()
    assert [row[0] for row in terms] == [[], [], [], [], ["run", "", "deck"], ["bolt"]]


def test_rejects_oversized_stop_word_list(spark):
    with pytest.raises(BadInputError):
        Analyzer.from_table(
            spark.range(MAX_STOP_WORDS + 1).selectExpr("string(id) AS word")
        )


def test_count_term_hits(spark):
    cases = [
        ("red bolt", "red bolt red", 2),
        ("red red", "red", 2),
        ("ring", "spring", 1),
        ("deck", "Deck", 0),
        ("a  b", "cat", 2),
        ("red ", "blue", 0),
        ("a\tb", "a b", 0),
        ("% .", "any", 0),
        ("", "", 1),
        (" ", "red", 0),
    ]
    df = spark.createDataFrame(cases, "query string, text string, expected int")
    hits_df = df.select(
        "query", "text", count_term_hits(split_query("query"), col("text"))
    )
    assert list(map(tuple, hits_df.collect())) == cases
