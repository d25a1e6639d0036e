"""A small dataset with a hot key in every table, many ties and a wide range of malformed rows.

All names, phone numbers, diseases and corrupted strings are synthetic test data.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scanward import schemas
from scanward.plans.worked_example import WALK_IN_PATIENT_ID
from tests.support.pictures import encode_png, make_grid_image

NAN, INF = float("nan"), float("inf")
DISEASES = ["Alpha", "Beta", "Gámma", "Delta Shade", "Epsilon"]
NAMES = [
    "Đrạm Zưởn Ba",
    "ĐRẠM ZƯỞN BA",
    "Đrạm Zưởn Ba ",
    "Đrạm Flệ",
    "FLỆ (bé)",
    "Krào",
    "Vrầng",
    "",
]
HOSTS = ["hdfs://one.example:9000", "hdfs://two.example:8020", ""]
EDGE_CASE_LABELS = [
    None,
    "",
    " ",
    "[]",
    " [ ] ",
    "{}",
    "[{}]",
    "null",
    "7",
    '"text"',
    "[null]",
    '["Alpha"]',
    '[[{"disease": "Alpha"}]]',
    '[{"disease": "Alpha", "severity_level": 4}, 1]',
    '[{"disease": "Alpha", "severity_level": 4}, null]',
    '[{"disease": "Alpha", "severity_level": 4}] junk',
    '[{"disease": "Alpha", "severity_level": 4}]]',
    '{"disease": "Alpha"}, {"disease": "Beta"}',
    "[{'disease': 'Alpha'}]",
    '{"severity_level" :\t-0.1e1}',
    '[{"severity_level": 2, "other": -1}, {"severity_level": -1}]',
    '[{"disease": "Alpha", "severity_level":\n 4, "descri',
    '\n{"disease": "G\\u00e1mma", "severity_level": 3.0, "probability": 87.25}',
    '[{"Disease": "Alpha", "SEVERITY_LEVEL": 4, "other": {"disease": "Beta"}}]',
    '[{"disease": "", "severity_level": 2}, {"disease": null, "severity_level": 4, "probability": null}]',
    '[{"disease": "Beta", "probability": 0.6995}, {"disease": "Error"}, {"disease": "Alpha", "probability": 1}]',
]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    "ping",
    "17",
    "null",
    "{}",
    '[{"Image Index": "image-1.png"}]',
    '{"Image Index": "image-1.png"} junk',
    '{"Image Index": "image-1.png", "Patient I',
    '{"image index": "image-1.png", "device": {"Patient ID": "inner"}}',
    '{"Image Index": 12, "Patient ID": 12, "Patient Name": NaN, "Patient Sex": true, "hdfs_path": ""}',
]


def make_timestamp(day: int, hour=0, minute=0, second=0, micros=0) -> datetime:
    """Return a UTC timestamp in January 2024; out-of-range values roll over."""
    offset = timedelta(
        days=day - 1, hours=hour, minutes=minute, seconds=second, microseconds=micros
    )
    return datetime(2024, 1, 1, tzinfo=UTC) + offset


def make_object_id(created_at: datetime, serial: int = 0) -> str:
    return f"{int(created_at.timestamp()):08x}{serial:016x}"


def label(*findings: tuple[str, int]) -> str:
    return json.dumps(
        [
            {"disease": name, "probability": 0.8, "severity_level": level}
            for name, level in findings
        ]
    )


def write_rows(path: Path, table: str, rows: list[tuple] | list[dict]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(schemas.TABLE_SCHEMAS[table]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_edge_case_folder(data_dir: Path, seed: int = 1) -> None:
    for name, rows in EdgeCaseGenerator(seed).tables().items():
        write_rows(data_dir / f"{name}.parquet", name, rows)


class EdgeCaseGenerator(random.Random):
    def __new__(cls, seed: int):
        return super().__new__(cls)

    def tables(self) -> dict[str, list[tuple]]:
        predictions = [self.prediction(serial) for serial in range(2400)]
        ids = [row[0] for row in predictions]
        return {
            "predictions": predictions,
            "patients": [self.patient(serial) for serial in range(2000)],
            "patient_requests": self.redelivered(
                [self.request(serial) for serial in range(2000)]
            ),
            "examined_marks": self.redelivered(
                [self.mark(serial, ids) for serial in range(2000)]
            ),
            "scan_messages": [self.message(serial) for serial in range(2000)],
            "image_files": self.image_files(),
            "uploads": [self.upload(serial) for serial in range(150)],
            "manifest_lines": [
                (3 * serial, self.manifest_line()) for serial in range(2000)
            ],
            "caption_lines": [
                (2 * serial, self.caption_line()) for serial in range(300)
            ],
            "model_outputs": [self.output(serial) for serial in range(400)],
            "severity_rules": [
                (9, "Alpha", 4, "Bốn", None),
                (2, "Alpha", 1, "Một", "superseded"),
                (3, "Beta", 2, None, 'says "so"'),
                (4, "Gámma", 2, "Hai", "mô tả"),
                (5, "delta shade", 3, "Ba", "other case"),
                (6, None, 1, "Một", "no disease"),
                (7, "Epsilon", 3, "Ba", ""),
                (8, "", 1, "Một", "empty disease"),
            ],
            "model_classes": [
                (
                    10 * index + 5,
                    name,
                    -3.0,
                    [6.0 if cell == index else -0.01 for cell in range(64)],
                )
                for index, name in reversed(
                    list(enumerate([*DISEASES[:2], "", *DISEASES[2:]]))
                )
            ],
        }

    def one_of(self, *values):
        return self.choice(values)

    def mostly(self, default, *edge_cases, share=0.85):
        return default if self.random() < share else self.choice(edge_cases)

    def skewed(self, hot_key, other_key):
        return hot_key if self.random() < 0.4 else other_key

    def redelivered(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.choices(rows, k=100) + [rows[0]] * 1000
        return self.sample(rows, len(rows))

    def time(self) -> datetime:
        """Return a random timestamp, often on or near a day, hour, review range or reporting time boundary."""
        boundary = self.one_of(
            make_timestamp(7, 17),
            make_timestamp(14, 16, 59, 59),
            make_timestamp(30),
            make_timestamp(31),
            make_timestamp(1),
            make_timestamp(20, 5),
        )
        near_boundary = boundary + timedelta(
            seconds=self.one_of(
                -3600, -36, -1, 0, 0, 1, 36, 180, 1800, 3600, 3601, 86400
            )
        )
        return self.one_of(
            near_boundary, make_timestamp(0, second=self.randrange(33 * 86400))
        )

    def patient_id(self) -> str:
        return self.skewed(
            WALK_IN_PATIENT_ID, self.mostly(str(self.randrange(300)), "", " 1", "p1")
        )

    def image(self) -> str:
        return self.skewed(
            "image-0.png", f"image-{self.randrange(self.one_of(40, 900))}.png"
        )

    def location(self, image_name: str | None) -> str | None:
        return self.mostly(
            f"{self.choice(HOSTS)}/imaging/images/batch_001/{image_name}",
            None,
            "",
            "hdfs://one.example:1",
        )

    def prediction(self, serial: int) -> tuple:
        object_id = make_object_id(self.time(), serial)
        image_name = self.mostly(self.image(), None, "", share=0.95)
        findings = [
            (self.choice([*DISEASES, "No Finding"]), self.randrange(5))
            for _ in range(self.randint(1, 4))
        ]
        return (
            self.mostly(
                object_id,
                object_id.upper(),
                f"import-{serial}",
                object_id + "\n",
                f"-{serial}",
            ),
            image_name,
            self.one_of("0", "3", None),
            self.mostly(self.patient_id(), None, f"unregistered-{serial % 9}"),
            self.one_of(None, *NAMES),
            self.mostly(
                float(self.randrange(38, 44)),
                None,
                NAN,
                INF,
                -INF,
                -0.5,
                9.99,
                150.0,
                150.5,
                3e9,
            ),
            self.one_of("M", "F", "m", "", None),
            self.location(image_name),
            self.mostly(
                self.mostly(label(*findings), label(("Error", -1))),
                *EDGE_CASE_LABELS,
                share=0.8,
            ),
            self.one_of(True, False, None),
            self.mostly(self.time() + timedelta(microseconds=self.one_of(0, 1)), None),
        )

    def patient(self, serial: int) -> tuple:
        return (
            f"record-{self.randrange(10**6):06d}-{serial}",
            self.mostly(self.patient_id(), f"only-{serial}", share=0.6),
            self.choice(NAMES),
            self.one_of(40, 41, None),
            self.one_of("M", "F", "", None),
            self.mostly(f"000-{self.randrange(250)}", "", None),
            self.mostly(f"000-{self.randrange(250)}", "", None),
            None,
            self.time(),
        )

    def request(self, serial: int) -> tuple:
        patient_id = self.mostly(
            self.skewed("7", self.patient_id()), None, f"new-{serial % 20}", "only-1"
        )
        if self.random() < 0.45:
            return (
                serial,
                self.time(),
                self.mostly("delete", "rename", share=0.97),
                patient_id,
            )
        age = self.mostly(30, None, -1, 0, 150, 151)
        sex = self.mostly("F", "", None, "f", "M ")
        return (
            serial,
            self.time(),
            "create",
            patient_id,
            self.mostly("Krào", None, ""),
            age,
            sex,
            "000-1",
            "",
            "note",
        )

    def mark(self, serial: int, ids: list[str]) -> tuple:
        hot_id = next(
            prediction_id for prediction_id in ids if len(prediction_id) == 24
        )
        target_id = self.mostly(
            self.skewed(hot_id, self.choice(ids)),
            "",
            "undefined",
            "f" * 24,
            hot_id + " ",
        )
        return (
            serial,
            target_id,
            self.random() < 0.6,
            self.time() + timedelta(microseconds=self.one_of(0, 0, 1)),
        )

    def message(self, serial: int) -> tuple:
        image_name = self.mostly(self.image(), None, "", f"lost-{serial % 7}.png")
        body = {
            "Image Index": image_name,
            "Follow-up #": self.one_of(0, "2", None),
            "Patient ID": self.mostly(self.patient_id(), 12, "12", None),
            "Patient Name": self.choice(NAMES),
            "Patient Age": self.mostly(
                41, 41.0, "41", NAN, None, 2**31, -(2**31), [41]
            ),
            "Patient Sex": "F",
            "hdfs_path": self.location(image_name),
        }
        payload = self.mostly(
            json.dumps(body, ensure_ascii=self.random() < 0.5), *EDGE_CASE_PAYLOADS
        )
        return (
            5 * 10**9 + 7 * serial,
            self.time() + timedelta(microseconds=self.one_of(0, 0, 999_999)),
            payload,
        )

    def picture(self) -> bytes:
        gray = make_grid_image(
            self.sample(range(6), self.randrange(4)),
            self.mostly(224, 64, 223, 301),
            self.randrange(90),
        )
        samples = self.mostly(gray, np.stack([gray, gray // 2, 255 - gray], axis=2))
        png = encode_png(
            samples,
            self.mostly((0, 2, 2, 1), (4, 3, 2)),
            chunk_bytes=self.one_of(50, 10**6),
        )
        return self.mostly(
            png, png[: len(png) // 2], png[:33], png[:14], b"", b"<html></html>"
        )

    def image_files(self) -> list[tuple]:
        folders = ("/imaging/images/batch_001", "/imaging/inbox")
        paths = [
            f"{folder}/image-{number}.png" for folder in folders for number in range(36)
        ]
        paths += [
            "/imaging/images/stray.TXT",
            "/imaging/images/b/ảnh.JPeG",
            "/imaging/inbox/a,b.png",
            "bare",
            "/top",
        ]
        return [(path, self.time(), self.picture()) for path in paths]

    def upload(self, serial: int) -> tuple:
        return (
            serial,
            self.time(),
            self.mostly(
                self.one_of("a.png", "b.1.PNG", "c.jpeg"),
                None,
                "png",
                ".png",
                "a.png ",
                "a.gif",
            ),
            self.mostly("image/png", "image/jpeg", None, "IMAGE/PNG"),
            self.mostly(self.picture(), None, share=0.97),
            self.one_of(None, None, "", "17"),
            self.one_of(
                None,
                "Người Mới",
                "NGƯỜI MỚI",
                f"Khách {serial % 9}",
                self.choice(NAMES),
            ),
            self.mostly(40, None, -1, 0, 150, 151),
            self.mostly("M", None, "", "x"),
            self.mostly(1, None, 0, -1),
        )

    def manifest_line(self) -> str:
        fields = [
            self.mostly(self.image(), "", " image-1.png", '"a,b.png"', '"image-2.png"'),
            self.mostly("3", "", "-1", "0000000007", "٣"),
            self.mostly(str(self.randrange(20)), "", '""', " 5 "),
            self.one_of("Krào", '"Đrạm, Ba"', '"Jưu ""Zi"" Blul"', "back\\slash", "#1"),
            self.mostly("058", "058Y", "41.0", " 41"),
            "F",
            self.mostly(
                "|".join(self.sample(DISEASES, 2)), "No Finding", "", "Alpha|Alpha"
            ),
            "surplus",
        ]
        line = ",".join(fields[: self.mostly(7, 1, 3, 8)])
        return self.mostly(
            line, "", "   ", "\t", ",,,", "#note,1", line + "," * 25_000, share=0.95
        )

    def caption_line(self) -> str:
        record = {
            "image_id": self.one_of("a-1", 7, None),
            "caption": self.one_of(
                "mô tả", 'a "quoted" \\ word', "12", "true", "{", None, "long " * 2000
            ),
            "hdfs_path": self.location(self.image()),
            self.one_of("Caption", "dose.level", "", "s"): self.one_of(
                1.5, "1.5", False, [], {"caption": 1}, None
            ),
        }
        edge_cases = [
            "",
            " \t",
            "{}",
            "[1]",
            '{"caption": "cut',
            '{"caption": "x"} junk',
            '{"twice": 1, "twice": "1"}',
        ]
        return self.mostly(
            json.dumps(record, ensure_ascii=self.random() < 0.5), *edge_cases
        )

    def output(self, serial: int) -> tuple:
        logits = [
            self.mostly(
                self.randrange(-12, 9) / 4, NAN, None, INF, -INF, -0.0, 40.0, 50.0
            )
            for _ in range(8)
        ]
        confirmed = self.mostly(
            self.sample(DISEASES[:4], self.randrange(3)),
            None,
            [None, "Alpha"],
            ["alpha"],
        )
        failed = self.random() < 0.05
        return (
            serial,
            "back.png",
            None if failed else logits[: self.mostly(6, 0, 3, 8)],
            "timeout",
            confirmed,
        )
