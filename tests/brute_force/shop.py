"""In-memory reference dataset with enriched rows, TF-IDF features and least-squares models."""

import math
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import cache, cached_property
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq

from shelfrank.functions.porter2 import stem
from shelfrank.sources.tables import SCHEMAS
from tests.brute_force.text import bucket, hits, label, side, tokens

FIELDS = ("query", "title", "description", "attributes")


@dataclass(frozen=True)
class Pair:
    """A query-product pair joined with the product's attributes and one of its descriptions."""

    id: object
    product: object
    query: str
    title: str
    description: str
    attributes: str
    relevance: float | None = None

    def text(self, field):
        return getattr(self, field)


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def mean(values):
    values = list(values)
    return math.fsum(values) / len(values) if values else None


def root_mean_square(errors):
    squares = [error * error for error in errors]
    return math.sqrt(mean(squares)) if squares else None


class TfidfWeights:
    """TF-IDF weights fitted on the given rows and used to compute features for any row."""

    def __init__(self, shop, rows):
        self._shop = shop
        self.n_rows = len(rows)
        self.doc_freq = {
            field: Counter(b for row in rows for b in shop.counts(row.text(field)))
            for field in FIELDS
        }
        self.vector = cache(self._vector)
        self.features = cache(self._features)

    def idf(self, field, bucket_id):
        return math.log((self.n_rows + 1) / (self.doc_freq[field][bucket_id] + 1))

    def _vector(self, field, text):
        return {b: n * self.idf(field, b) for b, n in self._shop.counts(text).items()}

    def compare(self, row, field):
        """Return the dot product, squared norms and cosine, Euclidean and Tanimoto similarities."""
        q = self.vector("query", row.query)
        d = self.vector(field, row.text(field))
        dot = math.fsum(w * d.get(b, 0.0) for b, w in q.items())
        qq, dd = (math.fsum(w * w for w in vector.values()) for vector in (q, d))
        distance = math.hypot(
            *(q.get(b, 0.0) - d.get(b, 0.0) for b in q.keys() | d.keys())
        )
        cosine = dot / math.sqrt(qq * dd) if qq and dd else 1.0
        tanimoto = dot / (qq + dd - dot) if qq or dd else 1.0
        return dot, qq, dd, cosine, 1 / (1 + distance), tanimoto

    def _features(self, row):
        similarities = [
            value for field in FIELDS[1:] for value in self.compare(row, field)[3:]
        ]
        return (
            *similarities,
            *(hits(row.query, row.text(field)) for field in FIELDS[1:]),
        )

    def matrix(self, rows):
        return np.array([self.features(row) for row in rows], float).reshape(-1, 12)


class LeastSquares:
    def __init__(self, weights, rows, used=range(12)):
        self.weights, self._used = weights, list(used)
        design = np.column_stack(
            [np.ones(len(rows)), weights.matrix(rows)[:, self._used]]
        )
        solution = np.linalg.lstsq(design, [row.relevance for row in rows])[0]
        self.intercept = solution[0]
        self.coefficients = solution[1:]

    def __call__(self, row):
        features = np.array(self.weights.features(row))[self._used]
        return float(self.intercept + features @ self.coefficients)

    def rmse(self, rows):
        return root_mean_square(self(row) - row.relevance for row in rows)


class LocalShopDataset:
    """In-memory dataset exposing each Parquet table as a list of records, under the table name."""

    def __init__(self, folder):
        for name in SCHEMAS:
            records = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
            setattr(self, name, [SimpleNamespace(**record) for record in records])
        self.stop = {row.word for row in self.stop_words}
        self.terms = cache(
            lambda text: [stem(t) for t in tokens(text) if t not in self.stop]
        )
        self.counts = cache(lambda text: Counter(map(bucket, self.terms(text))))

    @cached_property
    def values_of(self):
        groups = group_by(self.product_attributes, lambda row: row.product_uid)
        return {
            product: sorted(row.value for row in rows if row.value is not None)
            for product, rows in groups.items()
            if product is not None
        }

    @cached_property
    def descriptions_of(self):
        groups = group_by(self.product_descriptions, lambda row: row.product_uid)
        return {
            product: [row.product_description for row in rows]
            for product, rows in groups.items()
            if product is not None
        }

    def enrich(self, pair_id, pair, relevance=None):
        product = pair.product_uid
        query = pair.search_term or ""
        title = pair.product_title or ""
        attributes = " ".join(self.values_of.get(product, []))
        return [
            Pair(
                pair_id, product, query, title, description or "", attributes, relevance
            )
            for description in self.descriptions_of.get(product, [""])
        ]

    @cached_property
    def train(self):
        graded = [(pair, label(pair.relevance)[1]) for pair in self.train_pairs]
        return [
            row
            for pair, y in graded
            if y is not None
            for row in self.enrich(pair.id, pair, y)
        ]

    @cached_property
    def test(self):
        return [row for pair in self.test_pairs for row in self.enrich(pair.id, pair)]

    @cached_property
    def fitting(self):
        return [row for row in self.train if side(row.id) == "fit"]

    @cached_property
    def validation(self):
        return [row for row in self.train if side(row.id) == "validation"]

    @cached_property
    def weights(self):
        return TfidfWeights(self, self.train)

    @cached_property
    def test_weights(self):
        return TfidfWeights(self, self.test)

    @property
    def pair_sets(self):
        return [
            ("train", self.train, self.weights),
            ("test", self.test, self.test_weights),
        ]

    @cached_property
    def holdout_model(self):
        return LeastSquares(self.weights, self.fitting)

    @cached_property
    def saved_model(self):
        return LeastSquares(self.weights, self.train)

    @cached_property
    def requests(self):
        return {request.request_id: request for request in self.pair_requests}

    @cached_property
    def votes(self):
        return list(
            {
                v.grade_id: v for v in self.request_grades if v.grade in (1, 2, 3)
            }.values()
        )

    @cached_property
    def deciding_updates(self):
        ordered = sorted(
            self.description_updates, key=lambda u: (u.changed_at, u.update_id)
        )
        return {u.product_uid: u for u in ordered if u.product_uid is not None}

    def texts(self, field):
        """Return the non-null values of a text field from the raw tables."""
        pairs = self.train_pairs + self.test_pairs
        texts = {
            "query": (pair.search_term for pair in pairs),
            "title": (pair.product_title for pair in pairs),
            "attributes": (row.value for row in self.product_attributes),
            "description": (
                row.product_description for row in self.product_descriptions
            ),
        }
        return [text for text in texts[field] if text is not None]
