"""Explicit schemas for the service's tables, which avoid schema inference on every read."""

PREDICTIONS = (
    "prediction_id string, image_index string, follow_up string, patient_id string, patient_name string, "
    "patient_age double, patient_sex string, hdfs_path string, predicted_label string, examined boolean, "
    "examined_at timestamp"
)
PATIENTS = (
    "record_id string, patient_id string, patient_name string, patient_age int, patient_sex string, "
    "phone string, address string, notes string, created_at timestamp"
)
PATIENT_REQUESTS = (
    "request_id bigint, requested_at timestamp, request_kind string, patient_id string, patient_name string, "
    "patient_age int, patient_sex string, phone string, address string, notes string"
)
EXAMINED_MARKS = (
    "mark_id bigint, prediction_id string, examined boolean, marked_at timestamp"
)
SCAN_MESSAGES = "msg_offset bigint, published_at timestamp, payload string"
IMAGE_FILES = "file_path string, modified_at timestamp, file_bytes binary"
UPLOADS = (
    "upload_id bigint, received_at timestamp, file_name string, content_type string, file_bytes binary, "
    "patient_id string, patient_name string, patient_age int, patient_sex string, follow_up int"
)
TEXT_LINES = "line_no bigint, line_text string"
MODEL_OUTPUTS = "output_id bigint, image_index string, logits array<float>, error_text string, confirmed array<string>"
SEVERITY_RULES = "line_no bigint, disease string, severity_level int, severity_name string, description string"
MODEL_CLASSES = "class_no bigint, disease string, bias double, weights array<double>"

# Predictions written by the scoring stream also reference their source message.
RESULTS = f"{PREDICTIONS}, msg_offset bigint, source string, source_id bigint"
PREDICTION_CHANGES = (
    "prediction_id string, patient_id string, action string, changed_at timestamp, mark_id bigint, examined boolean, "
    "examined_at timestamp, predicted_label string, "
    "before struct<examined:boolean,examined_at:timestamp,predicted_label:string>"
)
PATIENT_CHANGES = f"action string, changed_at timestamp, request_id bigint, {PATIENTS}"

TABLE_SCHEMAS = {
    "predictions": PREDICTIONS,
    "patients": PATIENTS,
    "patient_requests": PATIENT_REQUESTS,
    "examined_marks": EXAMINED_MARKS,
    "scan_messages": SCAN_MESSAGES,
    "image_files": IMAGE_FILES,
    "uploads": UPLOADS,
    "manifest_lines": TEXT_LINES,
    "caption_lines": TEXT_LINES,
    "model_outputs": MODEL_OUTPUTS,
    "severity_rules": SEVERITY_RULES,
    "model_classes": MODEL_CLASSES,
}


def column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema string. Assumes ", " separates columns and appears nowhere else."""
    return [column.split()[0] for column in schema.split(", ")]
