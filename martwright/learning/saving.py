"""Persist a trained model alongside its run's output tables."""

from __future__ import annotations

from uuid import uuid4

from pyspark.ml.util import MLWritable

from martwright.sources.runs import Run


def save_model(run: Run, name: str, model: MLWritable) -> str:
    """Save the model to a unique directory and return its path for the run report."""
    path = f"{run.root}/{name}/{uuid4().hex}"
    model.save(path)
    return path
