WITH fields AS (
    SELECT encounter_id, as_time AS rtc_date
    FROM $answers JOIN flat_obs USING (encounter_id)
    WHERE concept = '5096' AND encounter_type = 69
)
SELECT * FROM $linked_timeline
