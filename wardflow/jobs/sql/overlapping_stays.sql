WITH stays AS $silver_stays
SELECT this.encounter_id, patient_id, this.admission_date, this.discharge_date, count(*) AS overlap_count
FROM stays AS this JOIN stays AS other USING (patient_id)
WHERE this.stay_no <> other.stay_no
  AND this.admission_date < other.discharge_date AND other.admission_date < this.discharge_date
GROUP BY this.encounter_id, patient_id, this.admission_date, this.discharge_date, this.stay_no
