"""Schemas and column definitions shared across the library."""

PARTITION_KEY_COLUMNS = ("topic", "partition_id")
POSITION_COLUMNS = (*PARTITION_KEY_COLUMNS, "msg_offset")

MESSAGE_SCHEMA = (
    "topic string, partition_id bigint, msg_offset bigint, "
    "msg_ts timestamp, msg_key binary, msg_value binary"
)
PROGRESS_SCHEMA = "topic string, partition_id bigint, last_offset bigint"

# Every target table starts with a sequential surrogate key and a load timestamp.
GENERATED_COLUMNS = ("id", "date_created")

# Default table and topic names for the jobs.
EMPLOYEE_TABLE = "emp_records"
CONTACT_TABLE = "contact_records"
CONTACT_TOPIC = "transactions"

# Contact record fields, in serialization order.
CONTACT_FIELDS = ("name", "address", "phone", "email")

# Columns of a standard employee file, in order, mapped to their types in the employee table.
EMPLOYEE_COLUMNS = {
    "employee_id": "bigint",
    "first_name": "string",
    "last_name": "string",
    "email": "string",
    "hire_date": "string",
    "job_id": "string",
    "salary": "double",
    "manager_id": "bigint",
    "badge_no": "string",
    "is_active": "string",
    "updated_at": "timestamp",
}
