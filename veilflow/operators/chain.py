"""Config-driven transform chains and the registry of transform types."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from veilflow.config import ConfigError, read_config, required
from veilflow.operators import transforms

Transform = Callable[..., DataFrame]

_registry: dict[str, Transform] = {
    "Rollup": transforms.rollup_category,
    "Replace": transforms.mask_constant,
    "RemoveLastSection": transforms.keep_first_section,
    "OutwardCode": transforms.keep_outward_code,
    "Trim": transforms.trim_spaces,
    "Vocabulary": transforms.restrict_to_vocabulary,
    "Require": transforms.require_value,
    "Drop": transforms.drop_column,
}

# Default transform types for the three standard config entries, which may omit "type".
_IMPLIED_TYPES = {
    "Region": "Rollup",
    "PatientName": "Replace",
    "PostCode": "RemoveLastSection",
}


def register_transform(type_name: str) -> Callable[[Transform], Transform]:
    """Return a decorator that registers ``func(rows, name, **parameters)`` as a transform type.

    ``name`` and the parameters come from the config entry. The chain validates that the input column
    exists. The input column is ``source`` if the function has that parameter (None skips the check),
    and ``name`` otherwise.
    """

    def register(func: Transform) -> Transform:
        if _registry.setdefault(type_name, func) is not func:
            raise ConfigError(f"The transform type {type_name} is already registered")
        return func

    return register


@dataclass(frozen=True)
class Step:
    """A single transform in a chain. Parameters may contain secrets, so they are excluded from the repr."""

    type_name: str
    name: str
    parameters: Mapping[str, Any] = field(repr=False)

    def __post_init__(self) -> None:
        if self.type_name not in _registry:
            raise ConfigError(
                f"Unknown transform type {self.type_name!r} for {self.name}; known: {sorted(_registry)}"
            )
        self._source()

    @classmethod
    def from_config(cls, entry: Mapping[str, Any]) -> Step:
        name = required(entry, "name", "A transform")
        parameters = {
            key: value for key, value in entry.items() if key not in ("name", "type")
        }
        return cls(entry.get("type", _IMPLIED_TYPES.get(name)), name, parameters)

    def __call__(self, rows: DataFrame) -> DataFrame:
        # Fail fast: a misspelt column name would otherwise silently leave the real column unmasked.
        source = self._source()
        if source is not None and source not in rows.columns:
            raise ConfigError(
                f"{self.type_name} needs the column {source}, which is not among {rows.columns}"
            )
        return rows.transform(_registry[self.type_name], self.name, **self.parameters)

    def _source(self) -> str | None:
        try:
            bound_args = inspect.signature(_registry[self.type_name]).bind(
                None, self.name, **self.parameters
            )
        except TypeError as error:
            raise ConfigError(f"{self.type_name} of {self.name}: {error}") from None
        bound_args.apply_defaults()
        return bound_args.arguments.get("source", self.name)


@dataclass(frozen=True)
class TransformChain:
    """A callable sequence of transforms, applied in order to a batch or streaming DataFrame."""

    steps: tuple[Step, ...] = ()

    @classmethod
    def from_config(cls, config: Mapping[str, Any]) -> TransformChain:
        """Build a chain from ``{"transforms": [...]}``, first importing any ``modules`` that register custom types."""
        for module in config.get("modules", []):
            importlib.import_module(module)
        return cls(
            tuple(
                map(
                    Step.from_config, required(config, "transforms", "A transform list")
                )
            )
        )

    @classmethod
    def load(cls, path: str | Path) -> TransformChain:
        return cls.from_config(read_config(path))

    def with_parameters(self, name: str, **parameters: Any) -> TransformChain:
        """Return a copy of the chain with ``parameters`` overridden in the steps that write the column ``name``."""
        if all(step.name != name for step in self.steps):
            raise ConfigError(f"No transform writes the column {name}")
        return TransformChain(
            tuple(
                (
                    replace(step, parameters={**step.parameters, **parameters})
                    if step.name == name
                    else step
                )
                for step in self.steps
            )
        )

    def only(self, name: str) -> TransformChain:
        """Return a chain containing only the steps that write the column ``name``."""
        return TransformChain(tuple(step for step in self.steps if step.name == name))

    def __call__(self, rows: DataFrame) -> DataFrame:
        for step in self.steps:
            rows = step(rows)
        return rows
