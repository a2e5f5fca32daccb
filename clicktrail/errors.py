"""Exceptions raised when a quality check, solver or lookup fails."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any


class ConvergenceError(ArithmeticError):
    """Raised when an iterative solver fails to converge within its tolerance."""


class UnknownSummary(LookupError):
    """Raised when a summary name is not recognized."""


class MissingSummaryError(FileNotFoundError):
    """Raised when a summary file is missing from the stored descriptive statistics or is empty (zero bytes)."""


class GateFailure(Exception):
    """Raised when a step's input or output fails its quality checks, blocking all downstream steps."""

    def __init__(
        self,
        step: str,
        rules: Iterable[str],
        problem: str,
        remedy: str,
        issues: Sequence[Mapping[str, Any]] = (),
    ):
        super().__init__(f"{step}: {problem}")
        self.step = step
        self.rules = sorted(set(rules))
        self.problem = problem
        self.remedy = remedy
        self.issues = list(issues)

    def report(self) -> dict[str, Any]:
        """Return the failure report as a dict."""
        return {
            "status": "FAIL",
            "failed_step": self.step,
            "validation_rules": self.rules,
            "observed_problem": self.problem,
            "remedy": self.remedy,
            "issues": self.issues,
            "downstream_blocked": True,
        }
