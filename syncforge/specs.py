"""Table registry: what each replicated table looks like and how it merges.

Every change topic is named ``dbo.<Table>`` and carries full row images of
that table as JSON objects.  A :class:`TableSpec` pins down the registered
columns (names, order, Spark types), the key the central copy is unique on,
the column naming the sending site, and the merge rule used when change
messages are applied.  Site extract options (lookback column, status gate,
excluded columns) live in :class:`ExtractSpec`.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Merge rules.
LATEST = "latest"            # insert or replace the whole row; last arrival wins
STATUS_GUARD = "status_guard"  # replace only when DbStatus strictly rises
VERSION_LOG = "version_log"  # unsynced records only, stored with IsSync = 1
BUSINESS_KEY = "business_key"  # upsert on a business key, keep first Id/CreateDate

# Spark SQL type names used by the registry.
LONG, INT, STR, TS = "bigint", "int", "string", "timestamp_ntz"


@dataclass(frozen=True)
class TableSpec:
    table: str
    columns: tuple[tuple[str, str], ...]
    location_col: str
    rule: str = LATEST
    operational: bool = False
    key: tuple[str, ...] | None = None

    @property
    def topic(self) -> str:
        return f"dbo.{self.table}"

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def first_col(self) -> str:
        return self.columns[0][0]

    @property
    def key_cols(self) -> list[str]:
        if self.key is not None:
            return list(self.key)
        first = self.first_col
        return [first] if first == self.location_col else [first, self.location_col]

    def type_of(self, name: str) -> str:
        return dict(self.columns)[name]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{c}` {t}" for c, t in self.columns)


def _cols(spec: str) -> tuple[tuple[str, str], ...]:
    """Parse ``"A long, B, C ts"`` (unmarked columns are strings)."""
    aliases = {"long": LONG, "int": INT, "ts": TS, "": STR}
    out = []
    for part in spec.split(","):
        bits = part.split()
        out.append((bits[0], aliases[bits[1] if len(bits) > 1 else ""]))
    return tuple(out)


# Registered tables, columns in their registered order (the first is the
# primary key).  Column spelling is exact and case-sensitive.
REGISTRY: dict[str, TableSpec] = {
    s.topic: s
    for s in [
        TableSpec("Patient_Details", _cols(
            "PatientMasterID long, PatientID, PatientName, DOB, Gender, PatLocationID long, "
            "PatLocationName, CreateDate ts, ModifiedDate ts, LocationID long, IsSync int"),
            "LocationID"),
        TableSpec("Orders", _cols(
            "OrderID long, PatientMasterID long, BarcodeNo, BarcodeNoID, TestCode, Sampletype, "
            "SampleTypeID long, Samplecollectiontime ts, DbStatus int, CreatedDate ts, "
            "ModifiedDate ts, LocationID long, IsSync int"),
            "LocationID", STATUS_GUARD),
        TableSpec("Test_Parameters", _cols(
            "ResultID long, OrderID long, PatientMasterID long, MacDataGuid, ParameterCode, "
            "TestCode, Result, ResultType, DbStatus int, CreatedDate ts, ResultReceivedDate ts, "
            "ResultUpdateDate ts, ModifiedDate ts, MachineFID long, LocationID long, IsSync int, "
            "InstrumentId"),
            "LocationID", STATUS_GUARD),
        TableSpec("ProductAuth_Table", _cols(
            "AuthID long, AuthKey, CreateDate ts, ModifiedDate ts, ExpTime, MacID, MachineName, "
            "LocationID long, IsSync int"),
            "LocationID"),
        TableSpec("Users", _cols(
            "id long, firstName, lastName, email, phoneNumber, location, role, userName, "
            "confirmUserName, password, confirmPassword, createdDate ts, modifiedDate ts, "
            "IsDeleted int, IsActive int, LocationID long, IsSync int"),
            "LocationID"),
        TableSpec("ExtTestCodeConfiguration", _cols(
            "ID long, LISParamId, LISParamName, IsDeleted int, CreateDate ts, ModifiedDate ts, "
            "LocationID long, IsSync int"),
            "LocationID"),
        TableSpec("UtilityException", _cols(
            "ID long, MessageString, ErrorCode, Timestamp ts, MachineFID long, BarcodeNo, "
            "ModifiedDate ts, LocationID long, IsSync int"),
            "LocationID"),
        TableSpec("LocationMaster", _cols(
            "LocationID long, LocationName, CreateDate ts, ModifiedDate ts, CenterId long, "
            "IsSync int"),
            "LocationID"),
        TableSpec("KafkaBrokerStatus", _cols(
            "ID long, LocationID long, logType, issync int, created_at ts, updated_at ts, "
            "IsRunning int"),
            "LocationID"),
        TableSpec("LogException", _cols(
            "ID long, MachineFID long, MessageString, Timestamp ts, LogType, ErrorCode, "
            "ModifiedDate ts, LocationID long, IsSync int"),
            "LocationID", operational=True),
        TableSpec("Machine", _cols(
            "ID long, MachineName, LocationID long, CategoryID long, ConnectionMode, QCStatus, "
            "CreateDate ts, ModifiedDate ts, IsSync int, InstrumentId, IsDeleted int"),
            "LocationID", operational=True),
        TableSpec("QCIntegrationTable", _cols(
            "QCID long, SenderName, DateTimeofResult, LotID, ControlLevel, QCBottleNo, "
            "ActionCode, SampleType, Parameter, Dilution, ResultValue, Unit, ReferenceRange, "
            "Flags, RerunFlags, OperatorID, Comment1, Comment2, MachineFid long, InstrumentID, "
            "LocationId long, Dbstatus int, CreatedDate, Modifieddate, IsSync int"),
            "LocationId", operational=True),
        TableSpec("AppVersionLog", _cols(
            "Id long, InstallationVersionNumber, InstallationSystemName, UserName, "
            "InstrumentName, LocationName, CenterId long, LogDate ts, BuildVersion, BuildDate, "
            "IsSync int"),
            "CenterId", VERSION_LOG, operational=True),
        TableSpec("MachineMapping", _cols(
            "Id long, MachineFId long, ConfigMachineDataFID long, ParameterFId long, pFrom, pTo, "
            "TestParamFID long, Expression, DecimalPlaces int, CheckField, test, postfix, "
            "SampleType, IsDeleted int, CreateDate ts, ModifiedDate ts, TestFID long, "
            "LocationID long, IsSync int"),
            "LocationID", BUSINESS_KEY, operational=True,
            key=("MachineFId", "TestParamFID", "LocationID")),
    ]
}

OPERATIONAL_TOPICS = [t for t, s in REGISTRY.items() if s.operational]
CLINICAL_TOPICS = [t for t, s in REGISTRY.items() if not s.operational]

HEARTBEAT_COLUMNS = (("producer_id", STR), ("producer_name", STR), ("location_id", STR),
                     ("timestamp", TS))


@dataclass(frozen=True)
class ExtractSpec:
    """How a site table is extracted: its topic and per-table options."""

    source: str                    # site table name (file or JDBC table)
    topic: str
    lookback_col: str | None = None
    status_gate: bool = False
    exclude: tuple[str, ...] = field(default_factory=tuple)


# Shipped site tables and their extract options.
SITE_TABLES: list[ExtractSpec] = [
    ExtractSpec("test_parameters", "dbo.Test_Parameters", "CreatedDate", True, ("CentralResultID",)),
    ExtractSpec("lab_orders", "dbo.Orders", "CreatedDate", True),
    ExtractSpec("patient_details", "dbo.Patient_Details", "CreateDate"),
    ExtractSpec("machine", "dbo.Machine"),
    ExtractSpec("location_master", "dbo.LocationMaster"),
]

SITE_BY_TOPIC = {s.topic: s for s in SITE_TABLES}
