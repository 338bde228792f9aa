"""DuckDB SQL for frame spectra, computing the discrete Fourier transform by direct summation."""

from rotorlens.plans.shared_sql import FILE_CLASS, FRAME_CELLS, VALID_SAMPLE_RATES
from rotorlens.plans.signals_sql import SIGNAL_WINDOW_FEATURES

_SPECTRA = f"""
    WITH waves AS MATERIALIZED (
        SELECT bin::INTEGER AS bin, list(cos(bin * t % 1024 * pi() / 512) ORDER BY t) AS cosines,
            list(sin(bin * t % 1024 * pi() / 512) ORDER BY t) AS sines
        FROM range(1, 513) AS bins(bin), range(1024) AS steps(t) GROUP BY bins.bin
    ), shifted AS (
        SELECT *, x - min(x) OVER (PARTITION BY source_file, frame_id) AS y FROM ({FRAME_CELLS})
    ), series AS MATERIALIZED (SELECT source_file, frame_id, list(y ORDER BY r, c) AS ys FROM shifted GROUP BY ALL)
    SELECT source_file, frame_id, bin, sample_rate_hz, bin::DOUBLE * sample_rate_hz / 1024 AS frequency_hz,
        sqrt(list_dot_product(ys, cosines) ** 2 + list_dot_product(ys, sines) ** 2) / 1024 AS magnitude
    FROM series LEFT JOIN ({VALID_SAMPLE_RATES}) USING (source_file), waves"""

FRAME_SPECTRA = f"SELECT * EXCLUDE (sample_rate_hz) FROM ({_SPECTRA})"

FREQUENCY_FEATURES = f"""
SELECT source_file, frame_id,
    sum(frequency_hz * magnitude ** 2) / nullif(sum(magnitude ** 2), 0) AS mean_frequency,
    sum(frequency_hz * magnitude) / nullif(sum(magnitude), 0) AS frequency_center,
    sqrt(sum(frequency_hz ** 2 * magnitude) / nullif(sum(magnitude), 0)) AS rms_frequency,
    first(frequency_hz ORDER BY magnitude DESC, bin) FILTER (magnitude > 0) AS peak_frequency,
    CASE WHEN min(magnitude) < max(magnitude) THEN avg(d ** 4) / avg(d * d) ** 2 - 3 END AS spectral_kurtosis
FROM (SELECT *, magnitude - avg(magnitude) OVER (PARTITION BY source_file, frame_id) AS d FROM ({_SPECTRA}))
GROUP BY ALL"""

CONDITION_INDICATORS = f"""
SELECT spectral.source_file, frame_id, rms, peak_to_peak, kurtosis, skewness, crest_factor, shape_factor,
    impulse_factor, spectral.* EXCLUDE (source_file, frame_id), mean, std, variance, label
FROM (SELECT *, {FILE_CLASS} AS label FROM ({SIGNAL_WINDOW_FEATURES})) temporal
JOIN ({FREQUENCY_FEATURES}) spectral ON spectral.source_file = temporal.source_file AND window_id = 2 * frame_id"""

CLASS_MEAN_SPECTRUM = f"""
WITH means AS (
    SELECT lower({FILE_CLASS}) AS label, sample_rate_hz, bin, frequency_hz, count(*) AS n_frames,
        avg(magnitude) AS mean_magnitude
    FROM ({_SPECTRA}) WHERE sample_rate_hz IS NOT NULL GROUP BY ALL)
SELECT own.*, own.mean_magnitude - healthy.mean_magnitude AS deviation
FROM means own LEFT JOIN (SELECT * FROM means WHERE label = 'normal') healthy USING (sample_rate_hz, bin)"""

DOMINANT_FREQUENCIES = f"""
WITH means AS (
    SELECT source_file, bin, avg(magnitude) AS mean_magnitude, frequency_hz FROM ({_SPECTRA}) GROUP BY ALL
), peaks AS (
    SELECT * FROM means WINDOW bins AS (PARTITION BY source_file ORDER BY bin)
    QUALIFY mean_magnitude > lag(mean_magnitude) OVER bins AND mean_magnitude > lead(mean_magnitude) OVER bins)
SELECT source_file, (row_number() OVER (PARTITION BY source_file ORDER BY mean_magnitude DESC, bin))::INTEGER AS place,
    bin, mean_magnitude, frequency_hz
FROM peaks QUALIFY place <= 5"""

SIGNAL_TO_NOISE = f"""
SELECT source_file, n_frames, sum(power) AS total_power, 512 * quantile_cont(power, 0.5) AS noise_power,
    CASE WHEN total_power > noise_power AND noise_power > 0
        THEN 10 * log10((total_power - noise_power) / noise_power) END AS snr_db
FROM (SELECT source_file, count(*) AS n_frames, avg(magnitude ** 2) AS power
    FROM ({_SPECTRA}) GROUP BY source_file, bin)
GROUP BY source_file, n_frames"""
