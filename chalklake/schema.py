"""Column names and values for the Indonesian-language report-card data."""

PROVINCE = "provinsi"
DISTRICT = "kabupaten_kota"
SCHOOL_CODE = "kode_sekolah"
SCHOOL_NAME = "nama_satuan_pendidikan"
SCHOOL_TYPE = "jenis_satuan_pendidikan"
SCHOOL_STATUS = "status_satuan_pendidikan"
INDICATOR = "indikator"
INDICATOR_CODE = "kode_indikator"
LABEL = "label_capaian"
SCORE = "nilai_capaian"
CHANGE = "perubahan_capaian"
NOTE = "catatan"

IDENTIFIER_COLUMNS = (
    PROVINCE,
    DISTRICT,
    SCHOOL_CODE,
    SCHOOL_NAME,
    SCHOOL_TYPE,
    SCHOOL_STATUS,
)
METRIC_COLUMNS = (LABEL, SCORE, CHANGE)
BRONZE_COLUMNS = (*IDENTIFIER_COLUMNS, INDICATOR, INDICATOR_CODE, *METRIC_COLUMNS)
FACT_COLUMNS = (*BRONZE_COLUMNS, NOTE)

# District names are not unique across provinces, so regions need a composite key.
REGION_KEY = (PROVINCE, DISTRICT)
# The fact grain is one school and one indicator.
FACT_KEY = (SCHOOL_CODE, INDICATOR_CODE)

# Columns standardised in Silver, and the placeholder ("unknown") for their missing values.
CLEANED_COLUMNS = (PROVINCE, DISTRICT, SCHOOL_NAME, LABEL)
UNKNOWN = "tidak diketahui"

# Labels that the marts classify as good ("good") or red ("lacking", "low").
GOOD_LABELS = ("baik",)
RED_LABELS = ("kurang", "rendah")

# Indicators use one of two label scales: lacking, fair, good; or low, fair, high.
QUALITY_SCALE = ("kurang", "sedang", "baik")
LEVEL_SCALE = ("rendah", "sedang", "tinggi")
# These labels cover nearly all rows, but other values are allowed. The last means "not available".
KNOWN_LABELS = frozenset(
    [*QUALITY_SCALE, *LEVEL_SCALE, UNKNOWN, "capaian tidak tersedia"]
)

# The first letter of an indicator code is its dimension.
DIMENSIONS = ("A", "B", "C", "D", "E")
