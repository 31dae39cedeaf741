"""Feature engineering and models for readmission risk, length of stay, acuity, patient segments and demand."""
