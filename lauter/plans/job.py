"""Load, validate and run declarative jobs.

A job has the form ``{"steps": [...]}``, with optional defaults under ``arguments``. Each step has these fields:

* ``operation``: a name from :mod:`lauter.plans.operations`, or any function as ``package.module:function``, which
  can also be given as separate ``module`` and ``function`` fields;
* ``params``: literal arguments, where the string ``"${name}"`` is a placeholder for a runtime argument;
* ``inputs``: DataFrame arguments, each referencing an earlier output; an input overrides a param of the same name;
* ``output``: a name for the returned DataFrame.

The job's lake is injected into any operation with a ``lake`` parameter, and the ``spark`` input resolves to its
SparkSession. If an operation returns a streaming query, the job waits for it to terminate. DataFrames are lazily
evaluated, so the steps between a read and a write form a single Spark plan.
"""

from __future__ import annotations

import inspect
import logging
import pkgutil
import re
from collections import ChainMap
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lauter.plans.operations import OPERATIONS
from lauter.storage import load_document
from lauter.tables.lake import Lake

_log = logging.getLogger(__name__)

_SESSION_INPUT = "spark"


class JobError(Exception):
    """Base class for job errors. ``step`` is the 1-based number of the step that failed."""

    def __init__(self, job: str, step: int, reason: str) -> None:
        super().__init__(f"job {job}, step {step}: {reason}")
        self.step = step


class InvalidJob(JobError):
    """Raised when a job definition is invalid, before any step runs."""


class StepFailed(JobError):
    """Raised when a step fails. Subsequent steps are not run."""


@dataclass(frozen=True)
class Step:
    operation: str
    params: Mapping[str, Any] = field(default_factory=dict)
    inputs: Mapping[str, str] = field(default_factory=dict)
    output: str | None = None

    @classmethod
    def from_json(cls, config: Mapping) -> Step:
        kwargs = dict(config)
        if "module" in kwargs and "function" in kwargs:
            return cls(f"{kwargs.pop('module')}:{kwargs.pop('function')}", **kwargs)
        return cls(**kwargs)


@dataclass(frozen=True)
class Job:
    name: str
    steps: tuple[Step, ...]
    arguments: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def load(cls, spark: SparkSession, name: str) -> Job:
        """Load a job from a ``.json`` path, or by name from ``lauter/plans/jobs``."""
        return cls.from_json(name, load_document(spark, name, "plans/jobs"))

    @classmethod
    def from_json(cls, name: str, config: Mapping) -> Job:
        steps = []
        for step_number, step in enumerate(config["steps"], 1):
            with _wrap_errors(InvalidJob, name, step_number):
                steps.append(Step.from_json(step))
        return cls(name, tuple(steps), config.get("arguments", {}))


def run_job(
    lake: Lake,
    job: Job | str,
    arguments: Mapping[str, Any] | None = None,
    frames: Mapping[str, DataFrame] | None = None,
    operations: Mapping[str, Callable] | None = None,
) -> dict[str, DataFrame]:
    """Validate all steps of a job, run them in order, and return the DataFrames by name.

    ``frames`` provides initial named inputs, and ``operations`` extends the built-in operations.
    """
    job = Job.load(lake.spark, job) if isinstance(job, str) else job
    frames = dict(frames or {})
    inputs = ChainMap(frames, {_SESSION_INPUT: lake.spark})
    bound_steps = _validate_and_bind_steps(
        job,
        lake,
        {**job.arguments, **(arguments or {})},
        set(inputs),
        {**OPERATIONS, **(operations or {})},
    )
    for step_number, (step, run_step) in enumerate(zip(job.steps, bound_steps), 1):
        _log.info("job %s, step %d: %s", job.name, step_number, step.operation)
        with _wrap_errors(StepFailed, job.name, step_number):
            result = run_step(
                **{parameter: inputs[name] for parameter, name in step.inputs.items()}
            )
            if isinstance(result, StreamingQuery):
                result.awaitTermination()
            if step.output:
                if not isinstance(result, DataFrame):
                    raise TypeError(
                        f"{step.operation} returns no frame to call {step.output!r}"
                    )
                frames[step.output] = result
    return frames


def _validate_and_bind_steps(
    job: Job,
    lake: Lake,
    arguments: Mapping[str, Any],
    frames: set[str],
    operations: Mapping[str, Callable],
) -> list[Callable]:
    """Validate each step and return its operation with all arguments bound except its ``inputs``."""
    bound_steps = []
    for step_number, step in enumerate(job.steps, 1):
        with _wrap_errors(InvalidJob, job.name, step_number):
            function = _resolve_operation(step.operation, operations)
            if missing_inputs := set(step.inputs.values()) - frames:
                raise ValueError(
                    f"no earlier step has the output {min(missing_inputs)!r}"
                )
            signature = inspect.signature(function)
            params = {
                name: _substitute_arguments(value, arguments)
                for name, value in step.params.items()
                if name not in step.inputs
            }
            if "lake" in signature.parameters:
                params["lake"] = lake
            signature.bind(**params, **step.inputs)
            bound_steps.append(partial(function, **params))
            frames = frames | {step.output}
    return bound_steps


def _resolve_operation(name: str, operations: Mapping[str, Callable]) -> Callable:
    if ":" in name:
        return pkgutil.resolve_name(name)
    if name not in operations:
        raise ValueError(f"there is no operation {name!r}")
    return operations[name]


def _substitute_arguments(value: Any, arguments: Mapping[str, Any]) -> Any:
    if isinstance(value, list):
        return [_substitute_arguments(item, arguments) for item in value]
    if isinstance(value, dict):
        return {
            key: _substitute_arguments(item, arguments) for key, item in value.items()
        }
    if isinstance(value, str) and (placeholder := re.fullmatch(r"\$\{(\w+)\}", value)):
        if placeholder[1] not in arguments:
            raise ValueError(f"the run needs the argument {placeholder[1]!r}")
        return arguments[placeholder[1]]
    return value


@contextmanager
def _wrap_errors(kind: type[JobError], job: str, step: int) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        raise kind(job, step, str(error)) from error
