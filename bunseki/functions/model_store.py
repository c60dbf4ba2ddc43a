"""Fitted models saved under the shared work folder and reused while their inputs are unchanged.

Reports on a fitted model (importances, node tables, learning curves, topic
mixtures) load the saved model instead of training it again. The key combines
the job name, the parameters, and the size and modification time of every
input file, so a changed input trains a new model.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from bunseki.session import work_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def input_signature(spark: SparkSession, paths: Sequence[str]) -> list:
    """(path, bytes, latest modification time) of each input file or folder."""
    out = []
    for path in paths:
        p, fs = _fs(spark, path)
        status = fs.getFileStatus(p)
        size = fs.getContentSummary(p).getLength()
        out.append([path, int(size), int(status.getModificationTime())])
    return out


def model_path(spark: SparkSession, name: str, inputs: Sequence[str], params: dict) -> str:
    key = json.dumps([name, input_signature(spark, inputs), params], sort_keys=True, default=str)
    return f"{work_dir(spark)}/models/{name}-{hashlib.sha1(key.encode()).hexdigest()[:20]}"


def saved_at(spark: SparkSession, path: str) -> str | None:
    """The folder of the finished model of this name, or None."""
    p, fs = _fs(spark, f"{path}/finished")
    return spark.read.text(f"{path}/finished").first()[0] if fs.exists(p) else None


def save_finished(spark: SparkSession, path: str, write: Callable[[str], object]) -> str:
    """Let ``write`` fill a new folder and record it as the finished model of this name; returns the folder.

    A small file names the folder once it is complete, so a job that stops halfway leaves
    nothing that others would load.
    """
    folder = f"{path}/{uuid.uuid4().hex}"
    write(folder)
    p, fs = _fs(spark, f"{path}/finished")
    out = fs.create(p, True)
    out.write(folder.encode())
    out.close()
    return folder


def fit_or_load(spark: SparkSession, path: str | None, fit: Callable[[], object], loader) -> object:
    """Load the model saved at ``path``, or fit it and save it there."""
    if path is None:
        return fit()
    if found := saved_at(spark, path):
        return loader.load(found)
    model = fit()
    save_finished(spark, path, lambda folder: model.write().save(folder))
    return model
