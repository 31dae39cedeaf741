WITH stays AS $silver_stays
SELECT this.encounter_id, this.patient_id, this.admission_date, this.discharge_date,
       max(other.discharge_date) AS last_discharge_date,
       (this.admission_date - last_discharge_date)::INT AS gap_days,
       coalesce(gap_days <= 30, false)::INT AS is_30d_readmission
FROM stays AS this
LEFT JOIN stays AS other
       ON this.patient_id = other.patient_id AND other.stay_no < this.stay_no
         AND other.discharge_date <= this.admission_date
WHERE this.patient_id IS NOT NULL AND year(this.encounter_date) = 2025
GROUP BY this.encounter_id, this.patient_id, this.admission_date, this.discharge_date, this.stay_no
