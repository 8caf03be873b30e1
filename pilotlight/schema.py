"""Column names and record schemas shared by all jobs."""

# The seven fields of a reading, named as in the exports, the topic and the database.
METER = "num_pce"
READING_TYPE = "arf_type_releve"
START = "date_debut_consommation"
END = "date_fin_consommation"
RAW_VOLUME = "volume_brut"
CONVERTED_VOLUME = "volume_converti"
ENERGY = "energie"

PERIOD = (START, END)
MEASURES = (RAW_VOLUME, CONVERTED_VOLUME, ENERGY)
NUMBER_FIELDS = (READING_TYPE, *MEASURES)
READING_FIELDS = (METER, READING_TYPE, *PERIOD, *MEASURES)

# Width of the key column in the table that holds one reading per meter.
MAX_METER_ID_LENGTH = 45

# Alert levels, in descending order of severity.
CRITICAL = "CRITICAL"
HIGH = "HIGH"
ELEVATED = "ELEVATED"
ALERT_LEVELS = (CRITICAL, HIGH, ELEVATED)

ALERT_FIELDS = ("alert_time", "level", "code", "message")

# Record schema for all topics, regardless of the storage backend.
RECORD_TYPES = {
    "msg_id": "bigint",
    "topic_partition": "bigint",
    "topic_offset": "bigint",
    "received_at": "timestamp",
    "msg_key": "string",
    "payload": "binary",
}
RECORD_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in RECORD_TYPES.items())
ARRIVAL_ORDER = ("received_at", "msg_id")
