"""Configuration for the end-to-end pipeline: directories, file patterns, dictionaries and scoring rules."""

import json
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from pathlib import Path
from typing import Any

from freguesia.functions.rfv import DEFAULT_RULES, RfvRules, Segment
from freguesia.operators.matching import MATCH_THRESHOLD
from freguesia.plans.ingest_log import RUN_INTERVAL_DAYS
from freguesia.plans.transactions import PRODUCTS

# Default paths relative to ``data_root``; each can be overridden individually.
_DEFAULT_FOLDERS = {
    "raw_dir": "raw",
    "bronze_landing": "bronze/landing",
    "bronze_validated": "bronze/validated",
    "catalog_dir": "catalog",
    "silver_dir": "silver",
    "gold_dir": "gold",
}


@dataclass(frozen=True)
class FlowConfig:
    """Settings for one pipeline.

    ``files`` maps each dataset to a file name pattern; if unset, every file is ingested.
    If ``city_dictionary`` is unset, city names are inferred from the customer data.
    """

    raw_dir: str
    bronze_landing: str
    bronze_validated: str
    catalog_dir: str
    silver_dir: str
    gold_dir: str
    city_dictionary: str | None = None
    files: Mapping[str, str] | None = None
    delivery_every_days: int = RUN_INTERVAL_DAYS
    products: Sequence[str] = PRODUCTS
    threshold: float = MATCH_THRESHOLD
    rules: RfvRules = DEFAULT_RULES

    @property
    def log_dir(self) -> str:
        return f"{self.catalog_dir}/ingest_log"

    @classmethod
    def under(cls, data_root: str, **overrides: Any) -> "FlowConfig":
        """Create a config with the default layout under ``data_root``, applying any field ``overrides``."""
        default_paths = {
            name: f"{data_root}/{subdir}" for name, subdir in _DEFAULT_FOLDERS.items()
        }
        return cls(**(default_paths | overrides))

    @classmethod
    def from_file(cls, path: str) -> "FlowConfig":
        """Read a TOML, JSON or YAML file; ``flow.example.toml`` shows its sections."""
        raw_config = _parse(Path(path))
        settings = {
            **raw_config.get("paths", {}),
            **raw_config.get("audit", {}),
            **raw_config.get("matching", {}),
        }
        if "data_root" not in settings:
            raise ValueError(f"{path} must set paths.data_root.")
        if "files" in raw_config:
            settings["files"] = raw_config["files"]
        return cls.under(
            **settings, rules=_parse_rfv_rules(**raw_config.get("rfv", {}))
        )


def _parse(path: Path) -> dict[str, Any]:
    text = path.read_text(encoding="utf-8")
    if path.suffix not in (".yaml", ".yml"):
        return json.loads(text) if path.suffix == ".json" else tomllib.loads(text)
    try:
        import yaml
    except ImportError as error:
        raise RuntimeError(
            "Reading YAML needs PyYAML; TOML and JSON work without it."
        ) from error
    return yaml.safe_load(text)


def _parse_rfv_rules(**settings: Any) -> RfvRules:
    if "as_of" in settings:
        settings["as_of"] = date.fromisoformat(str(settings["as_of"]))
    if "segments" in settings:
        settings["segments"] = [Segment(**segment) for segment in settings["segments"]]
    return RfvRules(**settings)
