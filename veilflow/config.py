"""Helpers for reading JSON configuration files."""

from __future__ import annotations

import json
import os
from collections.abc import Mapping
from pathlib import Path
from typing import Any


class ConfigError(ValueError):
    """A setting is missing or invalid. Raised before any record is read."""


def read_config(path: str | Path) -> dict[str, Any]:
    """Load a configuration file, which must contain a JSON object."""
    try:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, json.JSONDecodeError) as error:
        raise ConfigError(
            f"Cannot read the configuration file {path}: {error}"
        ) from None
    if not isinstance(config, dict):
        raise ConfigError(f"The configuration file {path} must hold a JSON object")
    return config


def required(config: Mapping[str, Any], key: str, component: str) -> Any:
    """Return a required setting, or raise a ``ConfigError`` naming ``component`` if it is missing or null."""
    if config.get(key) is None:
        raise ConfigError(f"{component} needs the setting '{key}'")
    return config[key]


def resolve_secret(setting: str | Mapping[str, str]) -> str:
    """Resolve a secret given as a literal string or, to keep it out of the file, as ``{"env": "VARIABLE"}``."""
    if isinstance(setting, str):
        return setting
    env_var = required(setting, "env", "A secret")
    if env_var not in os.environ:
        raise ConfigError(f"The environment variable {env_var} is not set")
    return os.environ[env_var]
