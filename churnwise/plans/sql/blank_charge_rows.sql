SELECT * FROM contract WHERE TotalCharges = ' '
