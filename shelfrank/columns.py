"""Column names shared across pipeline stages."""

PRODUCT = "product_uid"
QUERY = "search_term"
LABEL = "relevance"
PREDICTION = "prediction"

# Maps the four text fields of a query-product pair to their column names.
TEXT_COLUMNS = {
    "query": QUERY,
    "title": "product_title",
    "description": "product_description",
    "attributes": "product_attributes",
}
FIELDS = tuple(TEXT_COLUMNS)
PAIR_FIELDS = ("query", "title")
CATALOG_FIELDS = ("description", "attributes")
PRODUCT_FIELDS = ("title", *CATALOG_FIELDS)

SIMILARITIES = ("cosine", "euclidean", "tanimoto")

# Model input columns, in feature vector order.
FEATURES = (
    *(f"{field}_{measure}" for field in PRODUCT_FIELDS for measure in SIMILARITIES),
    *(f"{field}_hits" for field in PRODUCT_FIELDS),
)
FEATURE_VECTOR = "ltr_features"
