"""Model settings and their defaults."""

from dataclasses import dataclass

# Model defaults: feature vector size, documents per window, minimum token length.
NUM_FEATURES = 1 << 20
WINDOW_SIZE = 500
MIN_TOKEN_LENGTH = 3

# Ingestion defaults: the mail folder to read and the refresh interval.
MAIL_FOLDER = "Inbox/test"
REFRESH_INTERVAL = "10 seconds"

# Prefixes that identify lines the sender did not write, keyed by line type.
LINE_PREFIXES = {"quoted": ">", "markup": "<", "attribution": "On"}

# Terms scored in every report, keyed by report column: a topic, a stop word, an unseen word.
PROBE_TERMS = {
    "score_spark": "spark",
    "score_the": "the",
    "score_absent": "thisShouldntHaveAScore",
}

WINDOW_SIDES = ("first", "latest")


@dataclass(frozen=True)
class ModelSettings:
    """Settings for tokenization, feature hashing and the document window summed into the model.

    ``window_side`` is ``"first"`` for the oldest documents of a corpus, ``"latest"`` for the
    newest.
    """

    num_features: int = NUM_FEATURES
    min_token_length: int = MIN_TOKEN_LENGTH
    window_size: int = WINDOW_SIZE
    window_side: str = "first"

    def __post_init__(self) -> None:
        for name in ("num_features", "min_token_length", "window_size"):
            if not 1 <= getattr(self, name) < 2**31:
                raise ValueError(f"{name} must be a positive 32-bit integer")
        if self.window_side not in WINDOW_SIDES:
            raise ValueError(f"window_side must be one of {WINDOW_SIDES}")


@dataclass(frozen=True)
class CleaningRules:
    """Prefixes of lines to drop from a body, and the placeholder for a fully filtered body."""

    drop_prefixes: tuple[str, ...] = tuple(LINE_PREFIXES.values())
    empty_text: str = ""


DEFAULT_MODEL = ModelSettings()
LATEST_MODEL = ModelSettings(window_side="latest")
DEFAULT_RULES = CleaningRules()
