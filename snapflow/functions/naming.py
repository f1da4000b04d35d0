"""Container and file naming for the working store. Names are deterministic, so reruns write to the same paths."""

from snapflow.functions.rule import rule

CONTAINER_PREFIX = "snap-"
_CONTAINER = rf"(?s)\A{CONTAINER_PREFIX}(.*)-((?!0000)[0-9]{{4}})([0-9]{{2}})([0-9]{{2}})([0-9]{{2}})\z"

_INVALID_PATH_COMPONENT = r"\A\.{0,2}\z|\x00"
_MAX_NAME_BYTES = 255
_MAX_PATH_BYTES = 1024


@rule("STRING", "TIMESTAMP", "INT")
def container_name(snapshot_name: str, event_ts: str, utc_offset_min: str) -> str:
    """Build the hourly container name ``snap-NAME-yyyyMMddHH``, using the publisher's UTC offset."""
    seconds = f"unix_seconds({event_ts}) + 60 * {utc_offset_min}"
    local_ts = f"CAST(timestampadd(SECOND, {seconds}, TIMESTAMP_NTZ '1970-01-01 00:00:00') AS STRING)"
    return f"concat('{CONTAINER_PREFIX}', {snapshot_name}, '-', translate(substring_index({local_ts}, ':', 1), '- ', ''))"


@rule("STRING")
def container_snapshot_name(container: str) -> str:
    """Extract the snapshot name from an hourly container name; return null for any other container."""
    return f"IF({container} RLIKE r'{_CONTAINER}', regexp_extract({container}, r'{_CONTAINER}', 1), NULL)"


@rule("STRING")
def container_hour(container: str) -> str:
    """Parse the hour in an hourly container name as a UTC timestamp; return null if it is missing or invalid."""
    parts = ", ".join(
        f"try_cast(regexp_extract({container}, r'{_CONTAINER}', {n}) AS INT)"
        for n in (2, 3, 4, 5)
    )
    return f"try_make_timestamp_ltz({parts}, 0, 0, 'UTC')"


@rule("INT", "STRING", "INT")
def partition_file(partition_id: str, scope_type: str, segment_index: str) -> str:
    """Build the file path for a key range, scope type and segment, relative to the snapshot directory."""
    return (
        f"concat({partition_id}, '/', {scope_type}, '/data_', {segment_index}, '.json')"
    )


@rule("STRING")
def sidecar_file(data_path: str) -> str:
    """Return the path of a partition file's metadata sidecar."""
    return rf"regexp_replace({data_path}, r'\.json\z', '_meta.json')"


@rule("STRING", "STRING")
def safe_folder_name(name: str, root: str) -> str:
    """Replace a directory name with ``~`` plus its MD5 if it allows path traversal or is invalid under ``root``.

    Slashes create subdirectories. Path components cannot be empty, ``.``, ``..`` or too long; HDFS also rejects colons.
    """
    is_invalid_component = f"step RLIKE r'{_INVALID_PATH_COMPONENT}' OR octet_length(step) > {_MAX_NAME_BYTES}"
    is_invalid_path = f"""exists(split({name}, '/'), step -> {is_invalid_component}) OR octet_length({name}) > {_MAX_PATH_BYTES}
                      OR {root} RLIKE '^(hdfs|viewfs):' AND contains({name}, ':')"""
    return f"IF({is_invalid_path}, concat('~', md5({name})), {name})"
