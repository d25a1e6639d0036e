from collections import Counter, defaultdict

from scanward.jobs.registry import apply_requests
from scanward.plans import patients
from scanward.sources.tables import read_table
from tests.support.awkward import make_timestamp
from tests.support.compare import assert_same_rows, collect_rows, read_table_rows

COMPARED_COLUMNS = (
    "patient_id",
    "patient_name",
    "patient_age",
    "patient_sex",
    "phone",
    "created_at",
)


def apply_requests_sequentially(data_dir: str) -> tuple[list[dict], set[int]]:
    """Apply requests in order and return the final registry rows and the IDs of requests that had no effect."""
    records_by_patient = defaultdict(list)
    rejected_ids = set()
    for row in sorted(
        read_table_rows(data_dir, "patients"), key=lambda row: row["record_id"]
    ):
        records_by_patient[row["patient_id"]].append(row | {"origin": row["record_id"]})
    requests = {
        (row["requested_at"], row["request_id"]): row
        for row in read_table_rows(data_dir, "patient_requests")
    }
    for (requested_at, request_id), request in sorted(requests.items()):
        records = records_by_patient[request["patient_id"]]
        is_valid = (
            None not in (request["patient_id"], request["patient_name"])
            and 0 <= (request["patient_age"] or 0) <= 150
            and request["patient_sex"] in ("M", "F", "", None)
        )
        if request["request_kind"] == "delete" and records:
            records.pop(0)
        elif request["request_kind"] == "create" and is_valid and not records:
            records.append(
                request
                | {"origin": f"request:{request_id}", "created_at": requested_at}
            )
        else:
            rejected_ids.add(request_id)
    return [
        {name: row[name] for name in ("origin", *COMPARED_COLUMNS)}
        for records in records_by_patient.values()
        for row in records
    ], rejected_ids


def test_registry_merge_matches_applying_requests_sequentially(spark, data_dir, out):
    expected, rejected_ids = apply_requests_sequentially(data_dir)
    assert_same_rows(
        patients.patient_registry_merge(spark, data_dir, output_dir=out), expected
    )
    rejected_rows = read_table(spark, out, "refused_requests").collect()
    assert sorted(row.request_id for row in rejected_rows) == sorted(rejected_ids)
    assert_same_rows(
        patients.patient_registry_merge(spark, data_dir, output_dir=out), expected
    )


def test_rerun_on_merged_registry_does_not_reapply_deletes(frame, out):
    # Synthetic patient records.
    registry_df = frame(
        "patients",
        *[
            {"record_id": record_id, "patient_id": "7", "patient_name": "Krào"}
            for record_id in "abc"
        ],
    )
    delete_request = {
        "request_id": 1,
        "requested_at": make_timestamp(1),
        "request_kind": "delete",
        "patient_id": "7",
    }
    create_request = delete_request | {
        "request_id": 2,
        "request_kind": "create",
        "patient_id": "8",
        "patient_name": "",
        "notes": "new",
    }

    first_run_df = apply_requests(
        registry_df, frame("patient_requests", delete_request, create_request), out
    ).patients
    created_df = first_run_df.filter("patient_id = '8'").select("notes", "created_at")
    assert collect_rows(created_df) == [
        {"notes": "new", "created_at": make_timestamp(1)}
    ]
    rerun_df = apply_requests(
        first_run_df, frame("patient_requests", delete_request, create_request), out
    ).patients
    assert_same_rows(rerun_df, first_run_df)

    final_df = apply_requests(
        rerun_df,
        frame("patient_requests", delete_request, delete_request | {"request_id": 3}),
        out,
    ).patients
    assert [row.record_id for row in final_df.filter("patient_id = '7'").collect()] == [
        "c"
    ]


def test_identity_groups_match_breadth_first_search(spark, data_dir):
    records = {row["record_id"]: row for row in read_table_rows(data_dir, "patients")}
    prediction_counts = Counter(
        row["patient_id"] for row in read_table_rows(data_dir, "predictions")
    )

    def get_match_keys(row: dict) -> list[tuple]:
        name = row["patient_name"].lower()
        contact_keys = [
            (column, name, row[column])
            for column in ("phone", "address")
            if name and row[column]
        ]
        return [("id", row["patient_id"]), *contact_keys]

    ids_by_match_key = defaultdict(list)
    for record_id, row in records.items():
        for match_key in get_match_keys(row):
            ids_by_match_key[match_key].append(record_id)

    expected, unvisited = [], set(records)
    while unvisited:
        group = [unvisited.pop()]
        for record_id in group:
            neighbors = {
                other_id
                for match_key in get_match_keys(records[record_id])
                for other_id in ids_by_match_key.pop(match_key, [])
            } & unvisited
            unvisited -= neighbors
            group += neighbors
        total_predictions = sum(
            prediction_counts[patient_id]
            for patient_id in {records[record_id]["patient_id"] for record_id in group}
        )
        group_fields = {
            "group_id": min(group),
            "group_size": len(group),
            "group_predictions": total_predictions,
        }
        expected += [
            {
                "record_id": record_id,
                "patient_id": records[record_id]["patient_id"],
                **group_fields,
            }
            for record_id in group
        ]
    assert_same_rows(patients.patient_identity_groups(spark, data_dir), expected)
