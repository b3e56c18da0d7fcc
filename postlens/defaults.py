"""Default job parameters. Each job accepts overrides as keyword arguments."""

MAX_ITEMS_PER_FETCH = 100_000
INGEST_RETRIES = 2
RETENTION_DAYS = 30

MIN_CLEAN_LENGTH = 12
LANGUAGES = ("en", "fr")

MAX_TERMS = 50_000
MIN_DOCUMENT_COUNT = 2
MAX_DOCUMENT_FRACTION = 0.8
EMBEDDING_DIM = 300

N_CLUSTERS = 12
REFIT_GROWTH = 0.2
SEED = 42

MAX_MODEL_TOKENS = 512
SENTIMENT_BATCH_SIZE = 32
CREDIBILITY_BATCH_SIZE = 16

EXPLORER_LIMIT = 10_000
EXPLORER_DAYS_BACK = 7
N_TOP_WORDS = 10
N_EXAMPLES = 5
