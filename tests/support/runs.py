"""End-to-end job runs for tests. Jobs are mostly idle on small data, so ``conftest`` runs them concurrently up front."""

from dataclasses import dataclass

import pyarrow as pa
import pytest

from counterfoil.storage.tables import Warehouse


@dataclass(frozen=True)
class JobRun:
    job: str
    data_dir: str
    warehouse: Warehouse
    rows: pa.Table


def parametrize_job_runs(*jobs, on=("sample", "awkward")):
    """Parametrize a test's ``run`` fixture over each combination of job and dataset.

    The datasets are ``sample``, ``awkward`` (edge cases), ``empty``, and ``hot``: the edge-case data with limits
    low enough to trigger the plans for skewed groups. ``crowded`` lowers only the row limit for an invoice block.
    """
    cases = [
        pytest.param((job, dataset), id=f"{job}-{dataset}")
        for job in jobs
        for dataset in on
    ]
    return pytest.mark.parametrize("run", cases, indirect=True)
