SELECT customerID, BeginDate, EndDate, Type, PaperlessBilling, PaymentMethod, MonthlyCharges,
       TotalCharges, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport,
       StreamingTV, StreamingMovies, gender, SeniorCitizen, Partner, Dependents, MultipleLines
FROM contract
FULL OUTER JOIN internet USING (customerID)
FULL OUTER JOIN personal USING (customerID)
FULL OUTER JOIN phone USING (customerID)
