"""Row-by-row reference implementations of logic that cannot be expressed in SQL."""

import csv
import json
import math
import re

import numpy as np

from tests.support.compare import read_table_rows


def prepared(image: np.ndarray) -> np.ndarray:
    samples = image.astype(float)
    gray = (
        samples[:, :, 0]
        if image.shape[2] == 1
        else np.floor(samples @ [299, 587, 114] / 1000 + 0.5)
    )
    rows, columns = (
        [math.floor(i * size / 224) for i in range(224)] for size in gray.shape
    )
    return gray[rows][:, columns].astype(np.uint8)


class ReferenceModel:
    def __init__(self, data_dir: str):
        self.classes = sorted(
            read_table_rows(data_dir, "model_classes"), key=lambda row: row["class_no"]
        )
        rule_rows = sorted(
            read_table_rows(data_dir, "severity_rules"), key=lambda row: row["line_no"]
        )
        self.rules = {row["disease"]: row for row in rule_rows}

    def probabilities(self, image: np.ndarray) -> list[dict]:
        gray = prepared(image)
        features = [
            gray[y : y + 28, x : x + 28].mean() / 255
            for y in range(0, 224, 28)
            for x in range(0, 224, 28)
        ]
        return [
            {
                "class_no": row["class_no"],
                "disease": row["disease"],
                "probability": 1
                / (1 + math.exp(-row["bias"] - np.dot(row["weights"], features))),
            }
            for row in self.classes
            if row["disease"]
        ]

    def findings(
        self, image: np.ndarray | None, threshold: float
    ) -> list[tuple[str, int, float]]:
        if image is None:
            return [("Error", -1, 0.0)]
        findings = [
            (
                row["disease"],
                self.rules.get(row["disease"], {}).get("severity_level", 0),
                row["probability"],
            )
            for row in self.probabilities(image)
            if row["probability"] >= threshold
        ]
        return sorted(findings, key=lambda finding: finding[1:], reverse=True) or [
            ("No Finding", 0, 1.0)
        ]

    def top(self, image: np.ndarray | None, threshold: float = 0.65) -> dict:
        return dict(
            zip(
                ("top_disease", "top_level", "top_probability"),
                self.findings(image, threshold)[0],
            )
        )


def parse_json(text: str | None):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def parse_json_object(text: str | None) -> dict | None:
    value = parse_json(text)
    return value if isinstance(value, dict) else None


def as_text(value) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)


def parse_findings(label: str | None) -> list[dict]:
    value = parse_json(label)
    findings = value if isinstance(value, list) else [value]
    return findings if all(isinstance(finding, dict) for finding in findings) else []


def stored_level(prediction: dict) -> int:
    findings = parse_findings(prediction["predicted_label"])
    return int(findings[0].get("severity_level") or 0) if findings else 0


def extract_file_path(row: dict) -> str:
    return re.sub(r"^hdfs://[^/]+", "", row.get("hdfs_path") or "")


def read_manifest_fields(data_dir: str) -> list[list[str]]:
    lines = sorted(
        read_table_rows(data_dir, "manifest_lines"), key=lambda row: row["line_no"]
    )
    return [next(csv.reader([row["line_text"]]), []) + [""] * 7 for row in lines]


def pairwise_auc(scores: list[float], is_positive: list[bool]) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    scores = np.array(scores)
    is_positive = np.array(is_positive)
    return float(
        (np.sign(scores[is_positive][:, None] - scores[~is_positive]).mean() + 1) / 2
    )
