"""Versioned model bundles.

``<root>/<model_name>/models/`` holds saved ``PipelineModel`` folders, encoder and regressor
together.  ``<root>/<model_name>/v00000003-../`` is a one-row table, written last, that names the
folder of version 3, its input signature and its run.  A version counts only once that table is
complete, so a crashed save is never loaded and its number is used by the next save.  Nothing is
overwritten.
"""

from __future__ import annotations

import json
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiq.sources.snapshots import attempt_path, committed_path, completed_children


class ModelRegistry:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self, name: str) -> list[int]:
        return sorted({int(n[1:9]) for n in completed_children(self.spark, f"{self.root}/{name}", "v")})

    def latest(self, name: str) -> int | None:
        v = self.versions(name)
        return v[-1] if v else None

    def save(self, name: str, bundle: PipelineModel, signature: dict, run_name: str | None = None) -> int:
        """Save ``bundle`` as the next version of ``name``; returns the version."""
        version, folder = (self.latest(name) or 0) + 1, f"{self.root}/{name}/models/{uuid.uuid4().hex}"
        bundle.save(folder)
        self.spark.createDataFrame(
            [(folder, json.dumps(signature), run_name)], "folder string, signature string, run_name string"
        ).coalesce(1).write.parquet(attempt_path(f"{self.root}/{name}", version))
        return version

    def resolve(self, name: str, version="latest") -> int:
        if version in (None, "latest"):
            v = self.latest(name)
            if v is None:
                raise FileNotFoundError(f"no committed version of {name}")
            return v
        v = int(version)
        if v not in self.versions(name):
            raise FileNotFoundError(f"{name} has no committed version {v}")
        return v

    def load(self, name: str, version="latest") -> tuple[PipelineModel, dict, int]:
        v = self.resolve(name, version)
        saved = self.spark.read.parquet(committed_path(self.spark, f"{self.root}/{name}", v)).first()
        return PipelineModel.load(saved["folder"]), json.loads(saved["signature"]), v


def signature_of(df: DataFrame, inputs, output: str = "prediction") -> dict:
    """Input columns with their types, and the output, as recorded at training."""
    fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return {"inputs": [{"name": c, "type": fields[c]} for c in inputs],
            "output": {"name": output, "type": "double"}}


def check_signature(df: DataFrame, signature: dict) -> DataFrame:
    """Select and cast the signature's inputs; a missing input is an error and
    extra columns are ignored (kept aside, not passed to the model)."""
    missing = [i["name"] for i in signature["inputs"] if i["name"] not in df.columns]
    if missing:
        raise ValueError(f"inputs missing from the scoring data: {missing}")
    extras = [c for c in df.columns if c not in {i["name"] for i in signature["inputs"]}]
    return df.select(*extras, *[F.col(i["name"]).cast(i["type"]).alias(i["name"])
                                for i in signature["inputs"]])
