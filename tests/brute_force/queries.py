"""Brute-force reference implementations that compute the expected rows of each exact query."""

import hashlib
import math
from collections import Counter, defaultdict
from copy import copy
from datetime import timedelta
from functools import cache
from itertools import combinations

import numpy as np

from shelfrank.columns import FEATURES
from shelfrank.functions.porter2 import stem
from tests.brute_force.shop import (
    FIELDS,
    LeastSquares,
    Pair,
    TfidfWeights,
    group_by,
    mean,
    root_mean_square,
)
from tests.brute_force.text import (
    bucket,
    parse_csv_line,
    draw,
    hits,
    label,
    pieces,
    side,
    tokens,
)

_REQUIRED_COLUMNS = {
    "train": ["id", "product_uid", "product_title", "search_term", "relevance"],
    "test": ["id", "product_uid", "product_title", "search_term"],
    "attributes": ["product_uid", "value"],
    "descriptions": ["product_uid", "product_description"],
}
_VERDICTS = [
    "bad_header",
    "blank",
    "repeated_header",
    "malformed",
    "wrong_width",
    "accepted",
]


def _files(shop):
    """Yield the feed, name, header validity, verdict counts and accepted records of each file."""
    for (feed, name), rows in group_by(
        shop.csv_lines, lambda r: (r.feed, r.file_name)
    ).items():
        header, *lines = [
            row.line_text for row in sorted(rows, key=lambda r: r.line_id)
        ]
        columns = parse_csv_line(header) or []
        header_ok = feed in _REQUIRED_COLUMNS and all(
            columns.count(column) == 1 for column in _REQUIRED_COLUMNS[feed]
        )
        verdicts, records = Counter(), []
        for line in lines:
            values = parse_csv_line(line)
            conditions = [not header_ok, not line, line == header, not values]
            conditions += [len(values or []) != len(columns), True]
            verdict = _VERDICTS[conditions.index(True)]
            verdicts[verdict] += 1
            if verdict == "accepted":
                records.append(
                    tuple(
                        values[columns.index(column)]
                        for column in _REQUIRED_COLUMNS[feed]
                    )
                )
        yield feed, name, header_ok, verdicts, records


def _get_feed_records(shop, feed_name):
    return [
        record
        for feed, *_, records in _files(shop)
        if feed == feed_name
        for record in records
    ]


def read_pairs_csv(shop):
    train_rows = [("train", *record) for record in _get_feed_records(shop, "train")]
    return train_rows + [
        ("test", *record, None) for record in _get_feed_records(shop, "test")
    ]


def read_attributes_csv(shop):
    return _get_feed_records(shop, "attributes")


def read_descriptions_csv(shop):
    return _get_feed_records(shop, "descriptions")


def validate_csv_delivery(shop):
    for feed, name, header_ok, verdicts, _ in _files(shop):
        yield feed, name, header_ok, verdicts.total(), *(
            verdicts[verdict] for verdict in _VERDICTS
        )


def stream_csv_ingest(shop):
    for feed, files in group_by(_files(shop), lambda file: file[0]).items():
        if feed in _REQUIRED_COLUMNS:
            records = _get_feed_records(shop, feed)
            products = {
                record[_REQUIRED_COLUMNS[feed].index("product_uid")]
                for record in records
            } - {None}
            n_lines = sum(file[3].total() for file in files)
            yield feed, len(files), len(records), len(products), n_lines - len(records)


def parse_labels(shop):
    return [
        (pair.id, pair.relevance, *label(pair.relevance)) for pair in shop.train_pairs
    ]


def rollup_attributes(shop):
    return [
        (product, " ".join(values), len(values))
        for product, values in shop.values_of.items()
    ]


def enrich_pairs(shop):
    for name, rows, _ in shop.pair_sets:
        for r in rows:
            yield name, r.id, r.product, r.title, r.query, r.attributes, r.description, r.relevance


def split_holdout(shop):
    return [
        (key, draw(key), side(key)) for key in {pair.id for pair in shop.train_pairs}
    ]


def catalog_coverage(shop):
    for name, pairs in [("train", shop.train_pairs), ("test", shop.test_pairs)]:
        products = [pair.product_uid for pair in pairs]
        description_counts = [
            len(shop.descriptions_of.get(product, [])) for product in products
        ]
        yield (
            name,
            len(pairs),
            len({pair.id for pair in pairs}),
            len(set(products) - {None}),
            products.count(None),
            description_counts.count(0),
            sum(n > 1 for n in description_counts),
            sum(not shop.values_of.get(product) for product in products),
            sum(max(n, 1) for n in description_counts),
        )


def catalog_conflicts(shop):
    pairs = group_by(shop.train_pairs + shop.test_pairs, lambda pair: pair.product_uid)
    for product in (pairs.keys() | shop.descriptions_of.keys()) - {None}:
        rows, texts = pairs.get(product, []), shop.descriptions_of.get(product, [])
        titles = Counter(
            row.product_title for row in rows if row.product_title is not None
        )
        top_title = min(titles, key=lambda title: (-titles[title], title), default=None)
        if len(titles) > 1 or len(texts) > 1:
            yield product, len(rows), len(titles), top_title, len(texts), len(
                set(texts) - {None}
            )


def grade_conflicts(shop):
    rows = {row.id: row for row in shop.train if row.product is not None}.values()
    for key, group in group_by(rows, lambda row: (row.query, row.product)).items():
        grades = [row.relevance for row in group]
        if len(set(grades)) > 1:
            yield *key, len(grades), min(grades), max(grades), mean(grades)


def approx_heavy_keys(shop):
    total = len(shop.test_pairs)
    for column in ("product_uid", "search_term"):
        for value, n in Counter(
            getattr(pair, column) for pair in shop.test_pairs
        ).items():
            if value is not None and 100 * n >= total:
                yield column, str(value), n, total


def tokenize_texts(shop):
    for row in shop.product_descriptions:
        yield row.product_uid, tokens(row.product_description), len(
            tokens(row.product_description)
        )


def remove_stop_words(shop):
    for pair in shop.test_pairs:
        tokenized = [tokens(pair.search_term), tokens(pair.product_title)]
        filtered = [
            [token for token in text if token not in shop.stop] for text in tokenized
        ]
        yield pair.id, *filtered, sum(map(len, tokenized)) - sum(map(len, filtered))


def stem_corpus(shop):
    return [
        (r.product_uid, shop.terms(r.product_description))
        for r in shop.product_descriptions
    ]


def stem_vocabulary(shop):
    counts = Counter(
        t for field in FIELDS for text in shop.texts(field) for t in tokens(text)
    )
    return [
        (token, stem(token), n) for token, n in counts.items() if token not in shop.stop
    ]


def hash_collisions(shop):
    counts = Counter(
        t for field in FIELDS for text in shop.texts(field) for t in shop.terms(text)
    )
    for bucket_id, stems in group_by(counts, bucket).items():
        if len(stems) > 1:
            top = min(stems, key=lambda s: (-counts[s], s))
            total = sum(counts[s] for s in stems)
            yield bucket_id, len(stems), total, top, counts[top] / total


def unmatched_query_terms(shop):
    vocabulary = {
        t
        for field in FIELDS[1:]
        for text in shop.texts(field)
        for t in shop.terms(text)
    }
    unmatched = defaultdict(list)
    for query in shop.texts("query"):
        for term in set(shop.terms(query)) - vocabulary - {""}:
            unmatched[term].append(query)
    return [
        (term, len(texts), len(set(texts)), min(texts))
        for term, texts in unmatched.items()
    ]


def hashed_term_counts(shop):
    for product, values in shop.values_of.items():
        for bucket_id, n in shop.counts(" ".join(values)).items():
            yield product, bucket_id, n


def fit_idf(shop):
    for name, rows, weights in shop.pair_sets:
        for field in FIELDS:
            for bucket_id, n in weights.doc_freq[field].items():
                yield name, field, bucket_id, len(rows), n, weights.idf(
                    field, bucket_id
                )


def idf_drift(shop):
    models = (shop.weights, shop.test_weights)
    for field in FIELDS:
        shared_buckets = (
            models[0].doc_freq[field].keys() & models[1].doc_freq[field].keys()
        )
        drift = {
            b: models[1].idf(field, b) - models[0].idf(field, b) for b in shared_buckets
        }
        ranked = sorted(shared_buckets, key=lambda b: (-round(abs(drift[b]), 9), b))
        for rank, b in enumerate(ranked[:100], 1):
            counts = [weights.doc_freq[field][b] for weights in models]
            yield field, b, rank, *counts, *(
                weights.idf(field, b) for weights in models
            ), drift[b]


def tfidf_weights(shop):
    for field in FIELDS:
        for text in {row.text(field) for row in shop.train}:
            text_id = hashlib.sha256(text.encode()).hexdigest()
            for bucket_id, weight in shop.weights.vector(field, text).items():
                yield field, text_id, bucket_id, shop.counts(text)[bucket_id], weight


def tfidf_columns(shop):
    for row in shop.train:
        vectors = [shop.weights.vector(field, row.text(field)) for field in FIELDS]
        yield row.id, row.product, *(sorted(vector.items()) for vector in vectors)


def zero_vector_audit(shop):
    causes = ["empty_text", "no_tokens", "only_stop_words", "zero_idf", "normal"]
    for name, rows, weights in shop.pair_sets:
        for field in FIELDS:
            by_cause = defaultdict(list)
            for text in (row.text(field) for row in rows):
                stage_outputs = [text, tokens(text), shop.terms(text)]
                stage_outputs += [any(weights.vector(field, text).values()), False]
                by_cause[causes[list(map(bool, stage_outputs)).index(False)]].append(
                    text
                )
            for cause, texts in by_cause.items():
                yield name, field, cause, len(texts), len(set(texts)), len(texts) / len(
                    rows
                )


def export_dense_vectors(shop):
    for query in {row.query for row in shop.train}:
        dense = np.zeros(20_000)
        for bucket_id, weight in shop.weights.vector("query", query).items():
            dense[bucket_id] = weight
        yield query, len(dense), np.count_nonzero(dense), dense.sum(), dense.argmax()


def featurize_train_pairs(shop):
    return [
        (r.id, r.product, r.relevance, *shop.weights.features(r)) for r in shop.train
    ]


def featurize_test_pairs(shop):
    return [
        (row.id, row.product, *shop.test_weights.features(row)) for row in shop.test
    ]


def featurize_with_train_idf(shop):
    return [(row.id, row.product, *shop.weights.features(row)) for row in shop.test]


def field_similarities(shop):
    return [
        (r.id, f, *shop.weights.compare(r, f)) for r in shop.train for f in FIELDS[1:]
    ]


def term_hits(shop):
    for row in shop.test:
        counts = [hits(row.query, row.text(field)) for field in FIELDS[1:]]
        yield row.id, row.product, len(pieces(row.query)), *counts


def _correlation(xs, ys):
    return np.corrcoef(xs, ys)[0, 1] if len(set(xs)) > 1 and len(set(ys)) > 1 else None


def term_hit_variants(shop):
    variants = {
        "raw": hits,
        "any_case": lambda query, text: hits(query.lower(), text.lower()),
        "whole_term": lambda q, text: sum(
            t in shop.terms(text) for t in shop.terms(q) if t
        ),
    }
    grades = [row.relevance for row in shop.train]
    for field in FIELDS[1:]:
        for name, count_hits in variants.items():
            counts = [count_hits(row.query, row.text(field)) for row in shop.train]
            yield field, name, sum(counts), np.count_nonzero(counts), _correlation(
                counts, grades
            )


def attribute_hit_rates(shop):
    pairs = group_by(shop.test_pairs, lambda pair: pair.product_uid)
    hits_by_attribute = defaultdict(list)
    for attribute in shop.product_attributes:
        if attribute.product_uid is not None and attribute.value is not None:
            for pair in pairs.get(attribute.product_uid, []):
                hit = any(
                    term and term in attribute.value
                    for term in pieces(pair.search_term)
                )
                hits_by_attribute[attribute.name or ""].append(
                    (attribute.product_uid, hit)
                )
    for name, rows in hits_by_attribute.items():
        products, hit_flags = zip(*rows)
        yield name, len(set(products)), len(rows), sum(hit_flags), sum(hit_flags) / len(
            rows
        )


def preview_features(shop):
    features = shop.weights.features
    rows = sorted(
        shop.train, key=lambda row: (row.id, [round(x, 6) for x in features(row)])
    )
    for row_number, row in enumerate(rows[:20], 1):
        yield row_number, row.id, row.product, row.relevance, list(features(row))


def feature_profile(shop):
    for name, rows, weights in shop.pair_sets:
        for feature, x in zip(FEATURES, weights.matrix(rows).T if rows else []):
            zero_one_counts = [np.sum(np.abs(x - value) <= 1e-12) for value in (0, 1)]
            yield name, feature, len(
                x
            ), x.min(), x.max(), x.mean(), x.std(), *zero_one_counts


def feature_drift(shop):
    train, test = (weights.matrix(rows).T for _, rows, weights in shop.pair_sets)
    for feature, *samples in zip(FEATURES, train, test):
        ordered = [np.sort(np.round(sample, 6)) for sample in samples]
        cdfs = [
            np.searchsorted(x, np.concatenate(ordered), "right") / len(x)
            for x in ordered
        ]
        yield feature, *map(np.mean, samples), np.abs(cdfs[0] - cdfs[1]).max()


def feature_correlations(shop):
    columns = dict(zip(FEATURES, shop.weights.matrix(shop.train).T))
    columns["relevance"] = [row.relevance for row in shop.train]
    for a, b in combinations(columns, 2):
        yield a, b, len(shop.train), _correlation(columns[a], columns[b])


def grade_distribution(shop):
    def to_hundredths(row):
        return int(
            math.copysign(math.floor(abs(row.relevance) * 100 + 0.5), row.relevance)
        )

    for grade, rows in group_by(shop.train, to_hundredths).items():
        products = {row.product for row in rows} - {None}
        cosines = shop.weights.matrix(rows)[:, [0, 3, 6]].mean(axis=0)
        yield grade, len(rows), len(rows) / len(shop.train), len(products), *cosines


def fit_linear(shop):
    return [
        (row.id, side(row.id), row.relevance, shop.holdout_model(row))
        for row in shop.train
    ]


def fit_naive_bayes(shop):
    classes = dict(sorted(group_by(shop.fitting, lambda row: row.relevance).items()))
    class_counts = np.array([len(rows) for rows in classes.values()])
    feature_sums = np.array(
        [shop.weights.matrix(rows).sum(axis=0) for rows in classes.values()]
    )
    log_priors = np.log((class_counts + 1) / (class_counts.sum() + len(classes)))
    log_likelihoods = np.log(
        (feature_sums + 1) / (feature_sums.sum(axis=1, keepdims=True) + 12)
    )
    for row in shop.train:
        scores = log_priors + log_likelihoods @ shop.weights.features(row)
        posterior = 1 / np.exp(scores - scores.max()).sum()
        yield row.id, side(row.id), row.relevance, list(classes)[
            scores.argmax()
        ], posterior


def fit_ridge_on_term_weights(shop):
    query_buckets = sorted({b for row in shop.fitting for b in shop.counts(row.query)})
    column_index = {b: 13 + index for index, b in enumerate(query_buckets)}

    def featurize(row):
        x = np.concatenate(
            [[1.0], shop.weights.features(row), np.zeros(len(query_buckets))]
        )
        for bucket_id, weight in shop.weights.vector("query", row.query).items():
            if bucket_id in column_index:
                x[column_index[bucket_id]] = weight
        return x

    design = np.array([featurize(row) for row in shop.fitting])
    penalty = np.diag([0.0] + [2 * 0.005 * len(design)] * (12 + len(query_buckets)))
    grades = [row.relevance for row in shop.fitting]
    solution = np.linalg.solve(design.T @ design + penalty, design.T @ grades)
    return [
        (row.id, side(row.id), row.relevance, featurize(row) @ solution)
        for row in shop.train
    ]


def fit_pairwise_ranker(shop):
    gram_matrix = np.zeros((13, 13))
    for rows in group_by(shop.train, lambda row: row.query).values():
        values = np.column_stack(
            [shop.weights.matrix(rows), [row.relevance for row in rows]]
        )
        for index, first in enumerate(values):
            differences = values[index + 1 :] - first
            gram_matrix += differences.T @ differences / len(rows)
    return zip(
        FEATURES, np.linalg.lstsq(gram_matrix[:12, :12], gram_matrix[:12, 12])[0]
    )


def holdout_errors(shop):
    baseline = LeastSquares(shop.weights, shop.fitting, used=[])
    for name, model in [("linear", shop.holdout_model), ("mean", baseline)]:
        for split, rows in group_by(shop.train, lambda row: side(row.id)).items():
            errors = [abs(model(row) - row.relevance) for row in rows]
            yield name, split, len(rows), root_mean_square(errors), mean(errors), max(
                errors
            )


def evaluate_unseen_queries(shop):
    splits = group_by(shop.train, lambda row: side(row.query))
    weights = TfidfWeights(shop, splits["fit"])
    models = [
        LeastSquares(weights, splits["fit"], indices) for indices in (range(12), [])
    ]
    for split, rows in splits.items():
        yield split, len(rows), len({row.query for row in rows}), *(
            m.rmse(rows) for m in models
        )


def hash_space_curve(shop):
    for size in (2_000, 20_000, 200_000):
        resized = copy(shop)
        resized.counts = cache(
            lambda text: Counter(bucket(t, size) for t in shop.terms(text))
        )
        model = LeastSquares(TfidfWeights(resized, shop.train), shop.fitting)
        yield size, model.rmse(shop.fitting), model.rmse(shop.validation)


def linear_score_shift(shop):
    model = shop.saved_model
    test_idf_model = copy(shop.saved_model)
    test_idf_model.weights = shop.test_weights
    pairs = group_by(shop.test, lambda row: row.id).values()
    shifts = [max(map(test_idf_model, rows)) - max(map(model, rows)) for rows in pairs]
    return len(shifts), mean(shifts), root_mean_square(shifts), max(map(abs, shifts))


def alignment_distance(a, b):
    table = {(i, j): i + j for i in range(len(a) + 1) for j in range(len(b) + 1)}
    for i, j in (cell for cell in table if min(cell)):
        substitution_cost = table[i - 1, j - 1] + (a[i - 1] != b[j - 1])
        table[i, j] = min(table[i - 1, j] + 1, table[i, j - 1] + 1, substitution_cost)
        if min(i, j) > 1 and a[i - 2 : i] == b[j - 2 : j][::-1]:
            table[i, j] = min(table[i, j], table[i - 2, j - 2] + 1)
    return table[len(a), len(b)]


def correct_query_spelling(shop):
    def is_word(token):
        return token.isascii() and token.isalpha()

    texts = [text for field in FIELDS[1:] for text in shop.texts(field)]
    vocab = Counter(token for text in texts for token in tokens(text) if is_word(token))

    @cache
    def correct(token):
        max_edits = 2 if len(token) >= 8 else 1
        candidates = [
            word for word in vocab if len(set(token) ^ set(word)) <= 2 * max_edits
        ]
        ranked = sorted(
            (alignment_distance(token, word), -vocab[word], word) for word in candidates
        )
        return ranked[0][2] if ranked and ranked[0][0] <= max_edits else token

    for query in set(shop.texts("query")):
        original = tokens(query)
        oov_mask = [
            is_word(t) and len(t) > 3 and not (vocab[t] or t in shop.stop)
            for t in original
        ]
        fixed = [
            correct(token) if is_oov else token
            for token, is_oov in zip(original, oov_mask)
        ]
        yield query, " ".join(fixed), sum(oov_mask), sum(
            a != b for a, b in zip(original, fixed)
        )


def match_query_facets(shop):
    def normalize(text):
        return " ".join(filter(None, tokens(text)))

    for facet in ("brand", "color", "material"):
        rows = [
            row for row in shop.product_attributes if (row.name or "").lower() == facet
        ]
        attrs = {(row.product_uid, normalize(row.value)) for row in rows}
        attrs = {
            attr for attr in attrs if attr[0] is not None and attr[1] not in ("", "n/a")
        }
        products, phrases = {product for product, _ in attrs}, {
            value for _, value in attrs
        }
        for pair in {pair.id: pair for pair in shop.test_pairs}.values():
            query = f" {normalize(pair.search_term)} "
            if candidates := [value for value in phrases if f" {value} " in query]:
                query_value = min(
                    candidates, key=lambda value: (-value.count(" "), value)
                )
                status = "conflict" if pair.product_uid in products else "unknown"
                status = "match" if (pair.product_uid, query_value) in attrs else status
                yield pair.id, facet, pair.product_uid, query_value, status


def rater_agreement(shop):
    requests = group_by(shop.votes, lambda vote: vote.request_id).values()
    for n_raters, groups in group_by(requests, len).items():
        if n_raters > 1:
            variances = [
                np.var([vote.grade for vote in votes], ddof=1) for votes in groups
            ]
            unanimous_rate = variances.count(0) / len(groups)
            stddev = math.sqrt(mean(variances))
            yield n_raters, len(groups), unanimous_rate, stddev, stddev / math.sqrt(
                n_raters
            )


def _mean_label_and_prediction(shop, rows):
    return mean(row.relevance for row in rows), mean(map(shop.holdout_model, rows))


def errors_by_segment(shop):
    def get_segment(row):
        length = min(6, sum(term != "" for term in shop.terms(row.query)))
        return length, row.description != "", row.attributes != ""

    for key, rows in group_by(shop.validation, get_segment).items():
        yield *key, len(rows), *_mean_label_and_prediction(
            shop, rows
        ), shop.holdout_model.rmse(rows)


def worst_queries(shop):
    groups = group_by(shop.validation, lambda row: row.query)
    sse = {
        q: len(rows) * shop.holdout_model.rmse(rows) ** 2 for q, rows in groups.items()
    }
    ranked = sorted(groups, key=lambda query: (-round(sse[query], 6), query))
    for rank, query in enumerate(ranked[:100], 1):
        yield query, rank, len(groups[query]), sse[query], *_mean_label_and_prediction(
            shop, groups[query]
        )


def calibration_table(shop):
    model = shop.holdout_model
    for bin_id, rows in group_by(
        shop.validation, lambda row: math.floor(4 * model(row))
    ).items():
        fraction = len(rows) / len(shop.validation)
        yield bin_id, len(rows), fraction, *reversed(
            _mean_label_and_prediction(shop, rows)
        ), model.rmse(rows)


def _rank_products_by_query(rows, model):
    """Yield each query with its (product, max score, rows) tuples, sorted by descending score."""
    for query, query_rows in group_by(rows, lambda row: row.query).items():
        products = group_by(query_rows, lambda row: row.product)
        scored = [
            (p, max(map(model, group)), group)
            for p, group in products.items()
            if p is not None
        ]
        yield query, sorted(scored, key=lambda entry: (-round(entry[1], 6), entry[0]))


def ranking_quality(shop):
    def compute_dcg(gains):
        return sum(
            gain / math.log2(rank + 1) for rank, gain in enumerate(gains[:10], 1)
        )

    for query, ranked in _rank_products_by_query(shop.validation, shop.holdout_model):
        gains = [mean(row.relevance for row in rows) for *_, rows in ranked]
        dcg = compute_dcg(gains)
        ideal_dcg = compute_dcg(sorted(gains, reverse=True))
        if len(ranked) > 1:
            yield query, len(ranked), dcg, ideal_dcg, (
                dcg / ideal_dcg if ideal_dcg > 0 else None
            )


def feature_ablation(shop):
    groups = [
        "title",
        "description",
        "attributes",
        "cosine",
        "euclidean",
        "tanimoto",
        "hits",
    ]
    for excluded in [None, *groups]:
        indices = [
            i
            for i, name in enumerate(FEATURES)
            if excluded is None or excluded not in name
        ]
        model = LeastSquares(shop.weights, shop.fitting, indices)
        name = f"no_{excluded}" if excluded else "all"
        yield name, len(indices), model.rmse(shop.fitting), model.rmse(shop.validation)


def learning_curve(shop):
    for train_percent in (10, 20, 40, 70):
        rows = [row for row in shop.train if draw(row.id) < train_percent]
        model = LeastSquares(shop.weights, rows)
        yield train_percent, len(rows), model.rmse(rows), model.rmse(shop.validation)


def rank_candidates(shop):
    for query, ranked in _rank_products_by_query(shop.test, shop.saved_model):
        for rank, (product, score, _) in enumerate(ranked[:10], 1):
            yield query, product, rank, score, len(ranked)


def poorly_served_queries(shop):
    for query, rows in group_by(shop.test, lambda row: row.query).items():
        best_score = max(map(shop.saved_model, rows))
        if round(best_score, 6) < 2:
            products = {row.product for row in rows} - {None}
            yield query, len({row.id for row in rows}), len(products), best_score


def matches(shop, queries):
    """Yield each query with the cosine similarity of every matching product, highest first."""
    documents = [
        (p, text or "") for p, texts in shop.descriptions_of.items() for text in texts
    ]
    vectors = [shop.weights.vector("description", text) for _, text in documents]
    norms = [math.hypot(*vector.values()) for vector in vectors]
    inverted_index = defaultdict(list)
    for index, vector in enumerate(vectors):
        for bucket_id in vector:
            inverted_index[bucket_id].append(index)
    for query in queries:
        query_vector, scores = shop.weights.vector("query", query), {}
        for index in {index for b in query_vector for index in inverted_index[b]}:
            dot = sum(
                weight * vectors[index].get(b, 0.0)
                for b, weight in query_vector.items()
            )
            if dot > 0:
                product = documents[index][0]
                cosine = dot / (norms[index] * math.hypot(*query_vector.values()))
                scores[product] = max(cosine, scores.get(product, 0.0))
        yield query, dict(
            sorted(scores.items(), key=lambda item: (-round(item[1], 9), item[0]))
        )


def retrieve_for_head_queries(shop):
    counts = Counter(
        pair.search_term for pair in shop.test_pairs if pair.search_term is not None
    )
    head_queries = sorted(counts, key=lambda query: (-counts[query], query))[:100]
    for query, cosines in matches(shop, head_queries):
        for rank, product in enumerate(list(cosines)[:10], 1):
            yield query, product, rank, cosines[product]


def merge_description_updates(shop):
    for row in shop.product_descriptions:
        if row.product_uid not in shop.deciding_updates:
            yield row.product_uid, row.product_description, None
    for product, update in shop.deciding_updates.items():
        if not update.is_removed:
            yield product, update.product_description, update.update_id


def rescore_updated_products(shop):
    for pair_id, rows in group_by(shop.test, lambda row: row.id).items():
        old = rows[0]
        if update := shop.deciding_updates.get(old.product):
            text = "" if update.is_removed else update.product_description or ""
            new = Pair(pair_id, old.product, old.query, old.title, text, old.attributes)
            yield pair_id, old.product, max(
                map(shop.saved_model, rows)
            ), shop.saved_model(new)


def append_graded_requests(shop):
    for request_id, votes in group_by(shop.votes, lambda vote: vote.request_id).items():
        if request := shop.requests.get(request_id):
            fields = (request.product_uid, request.product_title, request.search_term)
            yield request_id, *fields, len(votes), mean(vote.grade for vote in votes)


def _build_graded_rows(shop):
    graded = append_graded_requests(shop)
    return [
        row for key, *_, y in graded for row in shop.enrich(key, shop.requests[key], y)
    ]


def extend_idf(shop):
    delta = TfidfWeights(shop, _build_graded_rows(shop))
    total = TfidfWeights(shop, shop.train + _build_graded_rows(shop))
    for field in FIELDS:
        for b, n in total.doc_freq[field].items():
            yield field, b, delta.doc_freq[field][b], n, total.n_rows, total.idf(
                field, b
            )


def retrain_on_new_grades(shop):
    new_splits = group_by(_build_graded_rows(shop), lambda row: side(row.id))
    rows = shop.train + new_splits.get("fit", [])
    holdout = new_splits.get("validation", [])
    old_rmse = shop.saved_model.rmse(holdout)
    new_rmse = LeastSquares(TfidfWeights(shop, rows), rows).rmse(holdout)
    improved = bool(holdout) and round(new_rmse, 6) < round(old_rmse, 6)
    yield "saved", len(shop.train), len(holdout), old_rmse, not improved
    yield "retrained", len(rows), len(holdout), new_rmse, improved


def score_request(shop, request):
    return max(map(shop.saved_model, shop.enrich(request.request_id, request)))


def _request_time(request):
    return request.requested_at or request.received_at


def stream_latest_scores(shop):
    pairs = group_by(
        shop.requests.values(), lambda r: (r.search_term or "", r.product_uid)
    )
    for (query, product), requests in pairs.items():
        latest = max(
            requests, key=lambda request: (_request_time(request), request.request_id)
        )
        if product is not None:
            yield query, product, len(requests), latest.request_id, score_request(
                shop, latest
            )


def stream_daily_rmse(shop):
    for day, votes in group_by(shop.votes, lambda vote: vote.graded_at.date()).items():
        matched = [vote for vote in votes if vote.request_id in shop.requests]
        errors = [
            score_request(shop, shop.requests[v.request_id]) - v.grade for v in matched
        ]
        counts = (len(matched), len(votes) - len(matched))
        yield day, *counts, mean(vote.grade for vote in matched), root_mean_square(
            errors
        )


def stream_query_idf(shop):
    n_rows = len(shop.requests)
    doc_freq = Counter(
        b for r in shop.requests.values() for b in shop.counts(r.search_term)
    )
    return [
        (b, n, n_rows, math.log((n_rows + 1) / (n + 1))) for b, n in doc_freq.items()
    ]


def stream_hourly_match_rates(shop):
    by_hour = group_by(
        shop.requests.values(),
        lambda r: (_request_time(r).date(), _request_time(r).hour),
    )
    for hour, requests in by_hour.items():
        n_late = sum(
            r.received_at - _request_time(r) > timedelta(hours=1) for r in requests
        )
        n_no_description = sum(
            r.product_uid not in shop.descriptions_of for r in requests
        )
        n_matched = sum(hits(r.search_term, r.product_title) > 0 for r in requests)
        yield *hour, len(
            requests
        ), n_late, n_no_description, n_matched, n_matched / len(requests)


def stream_description_terms(shop):
    for product, rows in group_by(
        merge_description_updates(shop), lambda row: row[0]
    ).items():
        counts = sum((shop.counts(text) for _, text, _ in rows), Counter())
        if product is not None:
            yield from ((product, b, n, rows[0][2]) for b, n in counts.items())
