"""Configuration file loading."""

import json
import tomllib
from collections.abc import Iterator
from contextlib import contextmanager
from importlib import resources
from pathlib import Path
from typing import Any

from yardlight.errors import ConfigError

try:
    import yaml
except ImportError:
    yaml = None

PACKAGED_PREFIX = "packaged:"


def _parse(filename: str, text: str) -> dict[str, Any]:
    if filename.endswith(".json"):
        return json.loads(text)
    if not filename.endswith((".yaml", ".yml")):
        return tomllib.loads(text)
    if yaml is None:
        raise ConfigError(f"{filename}: reading YAML needs PyYAML")
    try:
        return yaml.safe_load(text)
    except yaml.YAMLError as error:
        raise ValueError(error) from error


@contextmanager
def settings_from(path: str | None, packaged: str) -> Iterator[dict[str, Any]]:
    """Yield the settings parsed from a TOML, YAML or JSON file, using the ``packaged`` default if ``path`` is unset.

    A ``path`` like ``packaged:cube_report.toml`` refers to a file bundled with the library.
    Errors from missing or invalid settings in the ``with`` block are re-raised as ``ConfigError`` with the file name.
    """
    path = path or PACKAGED_PREFIX + packaged
    source = (
        resources.files(__package__) / path.removeprefix(PACKAGED_PREFIX)
        if path.startswith(PACKAGED_PREFIX)
        else Path(path)
    )
    try:
        yield _parse(source.name, source.read_text(encoding="utf-8"))
    except KeyError as error:
        raise ConfigError(
            f"{source.name}: missing or unknown setting {error}"
        ) from error
    except (OSError, TypeError, ValueError) as error:
        raise ConfigError(f"{source.name}: {error}") from error
