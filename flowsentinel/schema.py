"""The fixed flow schema and the derived column layout.

The flow table is flat: twelve nullable fields bound by position.  The
schema is always given, never inferred, so a scan never reads the data
twice and a type mismatch becomes a NULL field instead of a silent change
of column type.
"""

from pyspark.sql import types as T

# The twelve input fields, in file order.
FLOW_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.StringType(), True),
        T.StructField("src_ip", T.StringType(), True),
        T.StructField("dst_ip", T.StringType(), True),
        T.StructField("src_port", T.IntegerType(), True),
        T.StructField("dst_port", T.IntegerType(), True),
        T.StructField("protocol", T.StringType(), True),
        T.StructField("bytes_sent", T.LongType(), True),
        T.StructField("bytes_received", T.LongType(), True),
        T.StructField("duration_ms", T.IntegerType(), True),
        T.StructField("packets", T.IntegerType(), True),
        T.StructField("flag", T.StringType(), True),
        T.StructField("label", T.StringType(), True),
    ]
)

FLOW_COLUMNS = [f.name for f in FLOW_SCHEMA.fields]

TIME_FEATURES = ["hour", "day_of_week", "is_off_hours"]
NETWORK_FEATURES = ["ratio_bytes", "bytes_per_packet", "is_internal_src"]
PORT_FEATURES = ["port_category"]

# The nineteen columns of the enriched flow table, in order.
ENRICHED_COLUMNS = FLOW_COLUMNS + TIME_FEATURES + NETWORK_FEATURES + PORT_FEATURES

# Columns the ingest report profiles numerically.
VOLUME_COLUMNS = ["bytes_sent", "bytes_received", "duration_ms", "packets"]

# Integer-typed fields and their Spark type names, for CSV number validation.
NUMERIC_FIELD_TYPES = {f.name: f.dataType.simpleString() for f in FLOW_SCHEMA.fields
                       if isinstance(f.dataType, (T.IntegerType, T.LongType))}

# The value domains the collectors promise for the categorical fields.
PROTOCOLS = ["TCP", "UDP", "ICMP"]
TCP_FLAGS = ["ACK", "PSH-ACK", "SYN", "SYN-ACK", "FIN", "RST", "N/A"]
LABELS = ["normal", "port_scan", "ddos", "exfiltration"]
ATTACK_LABELS = ["port_scan", "ddos", "exfiltration"]
