"""Carrier configuration: file feed formats, poll response formats and alert thresholds."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from yardlight.config.files import settings_from

FEED_FIELDS = (
    "load",
    "trailer",
    "origin",
    "destination",
    "pickup",
    "next_run",
    "delivery",
    "next_stop",
)
POLL_FIELDS = ("shipment_id", "origin", "destination", "status", "eta")
ETA_FORMS = ("zulu", "offset", "epoch")


@dataclass(frozen=True)
class FeedConfig:
    """Settings for a carrier's delimited file feed. ``rules`` are SQL expressions overriding default cleaning rules."""

    ownership: str
    delimiter: str
    date_format: str
    blank_threshold: int
    headers: Mapping[str, str]
    rules: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if (
            len(self.delimiter) != 1
            or self.delimiter.isalnum()
            or self.delimiter == '"'
        ):
            raise ValueError(f"{self.delimiter!r} cannot be a delimiter")
        if set(self.headers) != set(FEED_FIELDS):
            raise ValueError(f"headers must name exactly {', '.join(FEED_FIELDS)}")


@dataclass(frozen=True)
class PollConfig:
    """Settings for parsing a carrier's JSON poll responses."""

    eta_form: str
    fields: Mapping[str, str]

    def __post_init__(self) -> None:
        if self.eta_form not in ETA_FORMS:
            raise ValueError(f"eta_form must be one of {', '.join(ETA_FORMS)}")
        if set(self.fields) != set(POLL_FIELDS):
            raise ValueError(f"fields must name exactly {', '.join(POLL_FIELDS)}")


@dataclass(frozen=True)
class CarrierConfig:
    """Feed and poll settings for all carriers, keyed by carrier code."""

    feeds: Mapping[str, FeedConfig]
    polls: Mapping[str, PollConfig]
    default_blank_threshold: int


def load_carriers(path: str | None = None) -> CarrierConfig:
    """Load the carrier configuration from ``path``, defaulting to the packaged file."""
    with settings_from(path, "carriers.toml") as settings:
        default_threshold = settings["default_blank_threshold"]
        feeds = {
            code: FeedConfig(**{"blank_threshold": default_threshold, **feed})
            for code, feed in settings["feeds"].items()
        }
        polls = {
            code: PollConfig(**poll) for code, poll in settings.get("polls", {}).items()
        }
        return CarrierConfig(feeds, polls, default_threshold)
