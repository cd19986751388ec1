"""Ingest, mask and store patient records with Spark, in batch or streaming mode."""

from veilflow.operators.chain import TransformChain, register_transform
from veilflow.policy import Policy
from veilflow.settings import Settings

__all__ = ["Policy", "Settings", "TransformChain", "register_transform"]
