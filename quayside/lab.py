"""Schema constants for the laboratory files delivered by the sites."""

# Categorical columns of a results export, in the encoder's output order.
CATEGORY_COLUMNS = (
    "po_priority_common_key",
    "po_to_department_key",
    "po_department_key",
    "po_mode_common_key",
    "po_type_common_key",
    "po_comm_common_key",
    "po_user_department_key",
    "po_encounter_type_common_key",
    "po_prescription_status_common_key",
    "duration_uom_common_key",
    "status_common_key",
    "result_status_common_key",
    "priority_common_key",
    "status_flag",
    "result_type",
    "hln",
)

# Categorical columns that describe the order, and so are available before its result.
ORDER_COLUMNS = tuple(name for name in CATEGORY_COLUMNS if name.startswith("po_"))

# Array, struct and binary columns of an export. Jobs write them; flat reports omit them.
NESTED_COLUMNS = ("flags", "ref_range", "signature")

# Field names and types of the specimen history file, in positional order.
SPECIMEN_FIELDS = {
    "specimen_key": "bigint",
    "order_key": "bigint",
    "collected_at": "timestamp",
    "volume_ml": "double",
    "is_chilled": "boolean",
    "remark": "string",
}
