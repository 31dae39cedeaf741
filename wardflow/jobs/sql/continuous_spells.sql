WITH stays AS $silver_stays,
     starts AS (
         SELECT DISTINCT this.patient_id, this.admission_date AS spell_start
         FROM stays AS this
         ANTI JOIN stays AS other
              ON this.patient_id = other.patient_id
             AND other.admission_date < this.admission_date AND this.admission_date <= other.discharge_date)
SELECT stays.patient_id, spell_start, max(discharge_date) AS spell_end, (spell_end - spell_start)::INT AS spell_days,
       count(*) AS stays, count(DISTINCT department) AS departments
FROM stays ASOF JOIN starts ON stays.patient_id = starts.patient_id AND admission_date >= spell_start
GROUP BY stays.patient_id, spell_start
