SELECT * FROM $validated_arrivals WHERE failure_reason IS NULL
